SELECT event_id, keyword, day, avg(interest_score) AS interest, max(interest_score) AS peak_score
FROM {{rows event_scores}}
JOIN {{rows sport_events_load}} USING (event_id)
WHERE event_date BETWEEN '2025-02-15' AND '2025-05-16' AND day BETWEEN -7 AND 7
GROUP BY ALL
