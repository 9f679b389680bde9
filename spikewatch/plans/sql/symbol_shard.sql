-- Every symbol (section 'all').
SELECT symbol_id, symbol FROM symbols
