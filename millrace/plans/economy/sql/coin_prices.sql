SELECT doc->>'id' AS symbol, CAST(epoch_ms({{whole r->>0}}) AS TIMESTAMPTZ) AS priced_at, {{number r->>1}} AS price
FROM {{files coin_prices}}, {{each doc->'prices'}} AS prices(r, n)
WHERE symbol IS NOT NULL AND priced_at IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, priced_at ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
