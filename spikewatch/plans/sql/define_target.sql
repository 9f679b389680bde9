-- Spike target per daily row, positions over the full history.
WITH counts AS (
    SELECT symbol_id, CAST(post_time AS DATE) AS day, COUNT(*) AS n
    FROM posts WHERE post_time IS NOT NULL GROUP BY 1, 2
), daily AS (
    SELECT p.symbol_id * 100000 + (p.date - DATE '1970-01-01') AS idx,
           p.symbol_id, p.date,
           (p.open + p.high + p.low + p.close) / 4.0 AS ohlc_average,
           ((p.open + p.high + p.low + p.close) * CAST(p.volume AS DOUBLE)) / 4.0 AS dollar_volume,
           CAST(COALESCE(c.n, 0) AS BIGINT) AS num_posts
    FROM prices p LEFT JOIN counts c ON c.symbol_id = p.symbol_id AND c.day = p.date
), w AS (
    SELECT symbol_id, date, ohlc_average AS p,
           ROW_NUMBER() OVER (PARTITION BY symbol_id ORDER BY date) - 1 AS i,
           COUNT(*) OVER (PARTITION BY symbol_id) AS n,
           AVG(ohlc_average) OVER (PARTITION BY symbol_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS a5,
           AVG(ohlc_average) OVER (PARTITION BY symbol_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS a10,
           AVG(dollar_volume) OVER (PARTITION BY symbol_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 10 FOLLOWING) AS v
    FROM daily
), labelled AS (
    SELECT symbol_id, date, i,
           CASE WHEN i >= n - 11 THEN NULL
                WHEN p <> 0 AND i > 60 AND a10 > CAST(0.00015 AS DOUBLE) AND v > CAST(500 AS DOUBLE) THEN
                    ((CASE WHEN a5 > 5.0 * p THEN 1.0 WHEN a5 < p THEN 0.0 ELSE (a5 - p) / (p * 4.0) END)
                   + (CASE WHEN a10 > 3.0 * p THEN 1.0 WHEN a10 < p THEN 0.0 ELSE (a10 - p) / (p * 2.0) END)) / 2.0
                ELSE 0.0 END AS defined_target
    FROM w
)
SELECT symbol_id, date, defined_target FROM labelled
