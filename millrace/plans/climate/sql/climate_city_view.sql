WITH latest AS (
    SELECT * FROM {{rows climate_stream_routing}}
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reading_type, city ORDER BY observed_at DESC NULLS LAST, message_id DESC
    ) = 1
)
SELECT city, country, w.temperature_category, w.high_humidity_flag, a.aqi, year AS gdp_year, gdp_value,
    gdp_growth_rate, gdp_value / nullif(a.aqi, 0) AS gdp_per_aqi,
    CASE
        WHEN gdp_growth_rate IS NULL OR a.aqi IS NULL THEN NULL WHEN gdp_growth_rate <= 0 THEN 'Shrinking Economy'
        WHEN a.aqi <= 50 THEN 'Sustainable Growth' ELSE 'Unsustainable Growth'
    END AS classification
FROM (FROM latest WHERE reading_type = 'weather') AS w
LEFT JOIN (FROM latest WHERE reading_type = 'air_quality') AS a USING (city)
LEFT JOIN {{rows city_economies}} USING (city)
