SELECT asset_type, symbol, strftime(priced_at, '%Y-%m') AS month, count(*) AS price_count, avg(price) AS avg_price,
    max(price) AS max_price, first(CAST(priced_at AS DATE) ORDER BY price DESC, priced_at) AS max_date, cpi_value
FROM {{rows asset_prices_with_index}}
GROUP BY ALL
