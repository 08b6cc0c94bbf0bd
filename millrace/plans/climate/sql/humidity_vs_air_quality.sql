SELECT high_humidity_flag, count(*) AS city_count, avg(aqi) AS avg_aqi, stddev_samp(aqi) AS aqi_stddev
FROM {{rows climate_city_view}}
WHERE aqi IS NOT NULL
GROUP BY ALL
