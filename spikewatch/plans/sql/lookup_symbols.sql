-- All registered symbols with ticker and board code.
SELECT symbol_id, symbol, board_code FROM symbols
