SELECT feed, count(*) AS files, count(*) FILTER (coalesce(body, '') = '') AS empty_files,
    count(*) FILTER (body <> '' AND NOT json_valid(body)) AS unreadable_files,
    max(landed_at) FILTER (json_valid(body)) AS last_readable_at
FROM lake_files
WHERE feed NOT IN ('stock_history', 'county_people', 'county_crime')
GROUP BY ALL
