SELECT cells[1] AS symbol, {{instant cells[2]}} AS priced_at, {{number cells[3]}} AS open, {{number cells[4]}} AS price
FROM {{rows csv_lines}}
WHERE feed = 'stock_history' AND n > 1 AND symbol IS NOT NULL AND priced_at IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, priced_at ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
