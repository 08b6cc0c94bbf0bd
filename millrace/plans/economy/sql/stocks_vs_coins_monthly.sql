SELECT *
FROM (
    SELECT strftime(priced_at, '%Y-%m') AS month, avg(price) AS avg_stock_close FROM {{rows stock_prices}} GROUP BY ALL
)
JOIN (
    SELECT strftime(priced_at, '%Y-%m') AS month, avg(price) AS avg_coin_price FROM {{rows coin_prices}} GROUP BY ALL
) USING (month)
