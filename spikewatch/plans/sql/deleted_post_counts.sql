-- Posts per price day with deleted posts, each dated by the nearest earlier post number that has a time.
WITH dated AS (
    SELECT symbol_id, post_time, subject, username,
           LAST_VALUE(CAST(post_time AS DATE) IGNORE NULLS) OVER (PARTITION BY symbol_id ORDER BY post_number) AS day
    FROM posts
), deleted AS (
    SELECT symbol_id, day, COUNT(*) AS n FROM dated
    WHERE post_time IS NULL AND subject = '<del>' AND username = '<del>' GROUP BY 1, 2
), counts AS (
    SELECT symbol_id, CAST(post_time AS DATE) AS day, COUNT(*) AS n FROM posts WHERE post_time IS NOT NULL GROUP BY 1, 2
)
SELECT p.symbol_id, p.date, COALESCE(c.n, 0) + COALESCE(x.n, 0) AS num_posts, COALESCE(x.n, 0) AS num_deleted
FROM prices p
LEFT JOIN counts c ON c.symbol_id = p.symbol_id AND c.day = p.date
LEFT JOIN deleted x ON x.symbol_id = p.symbol_id AND x.day = p.date
