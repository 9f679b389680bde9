-- Latest stored price day per symbol.
SELECT symbol_id, MAX(date) AS max_date FROM prices GROUP BY symbol_id
