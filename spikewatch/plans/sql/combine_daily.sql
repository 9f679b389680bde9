-- Daily table: price measures and the day's post count per stored price row.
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
)
SELECT idx, symbol_id, date, ohlc_average, dollar_volume, num_posts FROM daily
