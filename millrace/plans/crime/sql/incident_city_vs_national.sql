SELECT year(incident_date) AS year, count(*) FILTER (city <> 'National') AS city_total,
    count(*) FILTER (city = 'National') AS national_total,
    ((2000 * city_total + national_total) // (2 * national_total)) / 1000 AS contribution_ratio
FROM {{rows incidents_without_ids}}
WHERE incident_date IS NOT NULL
GROUP BY year
HAVING city_total > 0 AND national_total > 0
