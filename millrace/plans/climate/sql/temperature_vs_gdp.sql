SELECT temperature_category, count(*) AS city_count, avg(gdp_value) AS avg_gdp, min(gdp_value) AS min_gdp,
    max(gdp_value) AS max_gdp
FROM {{rows climate_city_view}}
WHERE gdp_value IS NOT NULL
GROUP BY ALL
