-- Latest 60 rows up to each Friday of June 2021, per symbol.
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
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol_id ORDER BY date) AS rn FROM daily
)
SELECT a.symbol_id AS anchor_symbol_id, a.date AS anchor_date, a.rn - r.rn AS "offset",
       r.date, r.ohlc_average, r.dollar_volume, r.num_posts
FROM numbered a JOIN numbered r ON r.symbol_id = a.symbol_id AND r.rn <= a.rn AND r.rn > a.rn - 60
WHERE a.date BETWEEN DATE '2021-06-01' AND DATE '2021-06-30' AND dayofweek(a.date) = 5
