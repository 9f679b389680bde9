-- Rows of the stored tables that break each declared limit or key.
SELECT 'symbols' AS table_name, 'symbol' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM symbols WHERE LENGTH(symbol) > 10
UNION ALL
SELECT 'symbols' AS table_name, 'name' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM symbols WHERE LENGTH(name) > 255
UNION ALL
SELECT 'symbols' AS table_name, 'board_code' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM symbols WHERE LENGTH(board_code) > 255
UNION ALL
SELECT 'symbols' AS table_name, 'status' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM symbols WHERE LENGTH(status) > 10
UNION ALL
SELECT 'symbol_changes' AS table_name, 'changed_from' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM symbol_changes WHERE LENGTH(changed_from) > 10
UNION ALL
SELECT 'symbol_changes' AS table_name, 'changed_to' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM symbol_changes WHERE LENGTH(changed_to) > 10
UNION ALL
SELECT 'posts' AS table_name, 'subject' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM posts WHERE LENGTH(subject) > 255
UNION ALL
SELECT 'posts' AS table_name, 'username' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM posts WHERE LENGTH(username) > 100
UNION ALL
SELECT 'messages' AS table_name, 'status' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM messages WHERE LENGTH(status) > 20
UNION ALL
SELECT 'messages' AS table_name, 'board_code' AS column_name, 'too_long' AS rule, COUNT(*) AS n_rows FROM messages WHERE LENGTH(board_code) > 255
UNION ALL
SELECT 'symbols', 'symbol', 'repeated', COUNT(*) FROM symbols WHERE symbol IN (SELECT symbol FROM symbols GROUP BY symbol HAVING COUNT(*) > 1)
UNION ALL
SELECT 'symbol_changes', 'symbol_id', 'unknown', COUNT(*) FROM symbol_changes x WHERE symbol_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM symbols s WHERE s.symbol_id = x.symbol_id)
UNION ALL
SELECT 'posts', 'symbol_id', 'unknown', COUNT(*) FROM posts x WHERE symbol_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM symbols s WHERE s.symbol_id = x.symbol_id)
UNION ALL
SELECT 'prices', 'symbol_id', 'unknown', COUNT(*) FROM prices x WHERE symbol_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM symbols s WHERE s.symbol_id = x.symbol_id)
