SELECT city, strftime(incident_date, '%Y-%m') AS month, count(*) AS incident_count
FROM {{rows incidents_without_ids}}
WHERE year(incident_date) BETWEEN 2020 AND 2024
GROUP BY ALL
