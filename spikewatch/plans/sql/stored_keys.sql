-- Stored post numbers and price days (days since 1970-01-01) per symbol.
SELECT DISTINCT 'post' AS kind, symbol_id, post_number AS value FROM posts
UNION
SELECT DISTINCT 'price' AS kind, symbol_id, CAST(date - DATE '1970-01-01' AS BIGINT) AS value FROM prices
