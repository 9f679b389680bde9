-- Price days per symbol.
SELECT symbol_id, COUNT(*) AS n FROM prices GROUP BY symbol_id
