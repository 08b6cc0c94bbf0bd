WITH prices AS (
    SELECT 'stock' AS asset_type, symbol, priced_at, price FROM {{rows stock_prices}}
    UNION ALL
    SELECT 'coin', * FROM {{rows coin_prices}}
),
levels AS (
    SELECT CAST({{instant r->>'date'}} AS DATE) AS cpi_date, {{number r->>'value'}} AS cpi_value
    FROM {{files price_index}}, {{each doc->'observations'}} AS observations(r, n)
    WHERE cpi_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY strftime(cpi_date, '%Y-%m') ORDER BY landed_at DESC, file_id DESC, n DESC
    ) = 1
)
SELECT * FROM prices JOIN levels ON strftime(priced_at, '%Y-%m') = strftime(cpi_date, '%Y-%m')
