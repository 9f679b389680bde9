-- Symbols with more than 60 price days.
SELECT symbol_id, COUNT(*) AS n FROM prices GROUP BY symbol_id HAVING COUNT(*) > 60
