SELECT description, count(*) AS incident_count
FROM {{rows incidents_without_ids}}
WHERE city = 'National'
GROUP BY ALL
ORDER BY incident_count DESC, description NULLS FIRST
LIMIT 10
