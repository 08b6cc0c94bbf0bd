SELECT DISTINCT exercises.name AS exercise_name, foods.description AS food
FROM {{rows exercises_load}} AS exercises, {{rows foods_load}} AS foods
WHERE lower(exercises.category) = 'arms' AND exercise_name IS NOT NULL AND food ILIKE '%chicken%'
ORDER BY ALL
LIMIT 10
