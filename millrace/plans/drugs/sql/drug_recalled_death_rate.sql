SELECT medicinalproduct, drugindication, count(DISTINCT safetyreportid) AS total_events,
    count(DISTINCT safetyreportid) FILTER (seriousnessdeath = 1) AS death_events,
    count(DISTINCT termination_date) AS recall_events,
    ((200000 * death_events + total_events) // (2 * total_events)) / 1000 AS death_event_rate
FROM {{rows drug_exposure_view}}
WHERE classification = 'Class I'
GROUP BY medicinalproduct, drugindication
HAVING death_events >= 10 AND recall_events >= 1
ORDER BY death_event_rate DESC, death_events DESC, medicinalproduct NULLS FIRST, drugindication NULLS FIRST
LIMIT 15
