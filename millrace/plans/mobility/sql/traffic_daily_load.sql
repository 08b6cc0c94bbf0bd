SELECT date, CAST(sum({{whole vol}}) AS BIGINT) AS vol
FROM (SELECT *, TRY(make_date({{whole yr}}, {{whole m}}, {{whole d}})) AS date FROM traffic_counts)
WHERE lower(boro) = 'manhattan' AND year(date) >= 2020
GROUP BY ALL
