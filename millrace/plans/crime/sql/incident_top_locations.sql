SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, location) AS place, location,
    count(*) AS total_incidents, count(*) FILTER (isodow(incident_date) >= 6) AS weekend_incidents
FROM {{rows incidents_without_ids}}
WHERE location IS NOT NULL
GROUP BY city, location
QUALIFY place <= 5
