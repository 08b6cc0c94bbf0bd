SELECT category, count(*) AS num_businesses, avg(rating) AS avg_rating, stddev_pop(rating) AS rating_stddev
FROM {{rows category_entries}}
GROUP BY ALL
HAVING num_businesses >= 5
ORDER BY round(avg_rating, 6) DESC NULLS LAST, num_businesses DESC, category
LIMIT 10
