WITH scored AS (
    SELECT TRY_CAST(regexp_extract(board_code, '(^|-)([0-9]+)$', 2) AS BIGINT) AS board_id, post_number,
           arg_max(struct_pack(p := sentiment_polarity, s := sentiment_subjectivity), message_id) AS m
    FROM messages WHERE status = 'Active' GROUP BY ALL
)
SELECT p.symbol_id, p.post_number,
       CASE WHEN c.m IS NULL THEN p.sentiment_polarity ELSE c.m.p END AS sentiment_polarity,
       CASE WHEN c.m IS NULL THEN p.sentiment_subjectivity ELSE c.m.s END AS sentiment_subjectivity
FROM posts p JOIN symbols y USING (symbol_id)
LEFT JOIN scored c ON c.board_id = y.board_id AND c.post_number = p.post_number
