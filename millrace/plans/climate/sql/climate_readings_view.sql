SELECT w.message_id AS weather_message_id, a.message_id AS air_message_id, city, country,
    w.observed_at AS weather_time, w.temperature, w.temperature_category, w.humidity, w.high_humidity_flag,
    a.observed_at AS air_time, a.aqi, a.aqi_category, year AS gdp_year, gdp_value, gdp_growth_rate
FROM (FROM {{rows climate_stream_routing}} WHERE reading_type = 'weather') AS w
LEFT JOIN (FROM {{rows climate_stream_routing}} WHERE reading_type = 'air_quality') AS a USING (city)
LEFT JOIN {{rows city_economies}} USING (city)
