SELECT CAST(moment AS DATE) AS date, sum({{number ridership}}) AS ridership
FROM (SELECT *, try_strptime(transit_timestamp, '%Y-%m-%dT%H:%M:%S.%g') AS moment FROM ridership_hours)
WHERE borough = 'Manhattan' AND moment > TIMESTAMP '2023-01-01 00:00:00'
GROUP BY ALL
