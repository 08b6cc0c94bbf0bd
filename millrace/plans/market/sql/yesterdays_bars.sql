SELECT *, 100 * (close - open) / nullif(open, 0) AS percent_change
FROM {{rows market_stocks_load}}
WHERE date = '2025-05-15'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY loaded_at DESC, file_id DESC) = 1
