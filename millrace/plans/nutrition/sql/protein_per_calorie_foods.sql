SELECT *, protein / calories AS protein_per_calorie
FROM {{rows food_logs}}
WHERE calories > 0 AND food_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY food_name ORDER BY round(protein_per_calorie, 6) DESC NULLS LAST, calories) = 1
ORDER BY round(protein_per_calorie, 6) DESC NULLS LAST, food_name, calories
LIMIT 5
