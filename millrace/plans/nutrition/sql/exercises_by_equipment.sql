SELECT equipment, count(*) AS exercise_count
FROM {{rows exercises_load}}
GROUP BY ALL
ORDER BY exercise_count DESC, equipment
LIMIT 10
