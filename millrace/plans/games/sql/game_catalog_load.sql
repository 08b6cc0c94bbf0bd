SELECT r->>'title' AS title, r->>'storeID' AS store_id,
    TRY_CAST(r->>'normalPrice' AS DECIMAL(5, 2)) AS normal_price,
    TRY_CAST(r->>'salePrice' AS DECIMAL(5, 2)) AS sale_price, TRY_CAST(r->>'savings' AS DECIMAL(5, 2)) AS savings,
    {{whole r->>'ratingPercent'}} AS rating, TRY_CAST(round(savings * rating * 0.01, 2) AS DECIMAL(9, 2)) AS value_score
FROM {{files game_deals}}, {{each doc}} AS deals(r, n)
