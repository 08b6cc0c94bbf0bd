WITH meals AS (
    SELECT DISTINCT food_name, description
    FROM {{rows food_logs}} JOIN {{rows foods_load}} ON contains(lower(food_name), lower(description))
    WHERE description <> ''
),
workouts AS (
    SELECT DISTINCT name AS exercise_name, equipment
    FROM {{rows exercises_load}} WHERE name IS NOT NULL AND equipment ILIKE '%dumbbell%'
)
SELECT * FROM meals, workouts ORDER BY ALL LIMIT 10
