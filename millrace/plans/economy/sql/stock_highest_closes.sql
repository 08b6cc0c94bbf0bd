SELECT symbol, CAST(priced_at AS DATE) AS date, price AS close
FROM {{rows stock_prices}}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price DESC, priced_at) = 1
