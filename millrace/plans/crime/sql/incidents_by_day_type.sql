SELECT city,
    CASE WHEN isodow(incident_date) >= 6 THEN 'Weekend' WHEN incident_date IS NOT NULL THEN 'Weekday' END AS day_type,
    count(*) AS incident_count
FROM {{rows incidents_without_ids}}
GROUP BY ALL
