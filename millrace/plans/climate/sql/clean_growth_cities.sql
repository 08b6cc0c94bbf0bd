SELECT city, country, gdp_growth_rate, aqi, temperature_category
FROM {{rows climate_city_view}}
WHERE classification = 'Sustainable Growth'
ORDER BY gdp_growth_rate DESC, city
LIMIT 10
