WITH places AS (
    SELECT r->>'city' AS city, r->>'country_code' AS country
    FROM {{files cities}}, {{each doc}} AS cities(r, n)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
),
economies AS (
    SELECT * FROM {{rows gdp_growth}} WHERE gdp_value IS NOT NULL QUALIFY year = max(year) OVER (PARTITION BY country)
)
SELECT * FROM places LEFT JOIN economies USING (country)
