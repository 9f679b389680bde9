-- Each symbol's 160th earliest price day, or its last.
SELECT symbol_id, MAX(date) AS nth_date
FROM (SELECT symbol_id, date, ROW_NUMBER() OVER (PARTITION BY symbol_id ORDER BY date) AS rn FROM prices) t
WHERE rn <= 160 GROUP BY symbol_id
