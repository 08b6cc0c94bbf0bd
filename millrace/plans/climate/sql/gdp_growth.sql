WITH years AS (
    SELECT r->>'country' AS country, {{whole r->>'year'}} AS year, {{number r->>'value'}} AS gdp_value
    FROM {{messages climate}}, {{each doc->'data'}} AS data(r, n)
    WHERE (doc->>'type') = 'gdp' AND country IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY publish_time DESC, message_id DESC, n DESC) = 1
)
SELECT years.*, round(100 * (years.gdp_value - base.gdp_value) / nullif(base.gdp_value, 0), 2) AS gdp_growth_rate
FROM years
ASOF LEFT JOIN (FROM years WHERE gdp_value IS NOT NULL) AS base
    ON years.country = base.country AND years.year > base.year
