SELECT category, count(DISTINCT name) AS num_businesses
FROM {{rows category_entries}}
GROUP BY ALL
ORDER BY num_businesses DESC, category
LIMIT 10
