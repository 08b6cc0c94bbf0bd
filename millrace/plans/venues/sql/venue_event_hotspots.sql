WITH zips AS (
    SELECT r->>'$._embedded.venues[0].postalCode' AS zip, count(*) AS event_count
    FROM {{files venue_events}}, {{each doc->'$._embedded.events'}} AS shows(r, n)
    WHERE zip IS NOT NULL
    GROUP BY ALL
)
SELECT zip, event_count, count(zip_code) AS business_count, CAST(5 * event_count AS DOUBLE) AS opportunity_score
FROM zips LEFT JOIN {{rows businesses_load}} ON zip_code = zip
GROUP BY ALL
ORDER BY event_count DESC, zip
LIMIT 5
