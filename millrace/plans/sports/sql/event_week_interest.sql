SELECT event_id, avg(interest_score) FILTER (day < 0) AS avg_pre_interest,
    avg(interest_score) FILTER (day = 0) AS event_day_interest,
    avg(interest_score) FILTER (day > 0) AS avg_post_interest, max(interest_score) AS peak_interest,
    first(date ORDER BY interest_score DESC, date) AS peak_date
FROM {{rows event_scores}}
WHERE day BETWEEN -7 AND 7
GROUP BY ALL
