-- Average price and dollar volume per price row.
SELECT symbol_id, date,
       (open + high + low + close) / 4.0 AS ohlc_average,
       ((open + high + low + close) * CAST(volume AS DOUBLE)) / 4.0 AS dollar_volume
FROM prices
