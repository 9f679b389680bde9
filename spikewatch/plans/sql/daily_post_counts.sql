-- Posts per symbol and calendar day; tombstones form the NULL day.
SELECT symbol_id, CAST(post_time AS DATE) AS day, COUNT(*) AS n FROM posts GROUP BY 1, 2
