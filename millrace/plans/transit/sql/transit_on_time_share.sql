WITH classes AS (
    SELECT transit_system,
        CASE
            WHEN wait_minutes <= 1 THEN 'On Time (<=1 min)'
            WHEN wait_minutes <= 5 THEN 'Minor Delay (2-5 min)'
            WHEN wait_minutes <= 10 THEN 'Moderate Delay (6-10 min)'
            ELSE 'Significant Delay (>10 min)'
        END AS delay_category,
        count(DISTINCT route_id) AS route_count, count(*) AS total_predictions
    FROM {{rows transit_analysis_view}}
    WHERE data_type = 'prediction' AND wait_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (total), ((20000 * total_predictions + total) // (2 * total)) / 100 AS percentage
FROM (SELECT *, sum(total_predictions) OVER (PARTITION BY transit_system) AS total FROM classes)
