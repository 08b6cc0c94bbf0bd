SELECT food_name, description, count(*) AS log_count, max(protein) AS max_protein
FROM {{rows food_logs}}
JOIN (SELECT DISTINCT description FROM {{rows foods_load}} WHERE description <> '')
    ON contains(lower(food_name), lower(description))
WHERE protein > 15
GROUP BY ALL
