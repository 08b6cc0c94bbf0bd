SELECT
    CASE
        WHEN page_count <= 100 THEN '0-100' WHEN page_count <= 200 THEN '101-200'
        WHEN page_count <= 300 THEN '201-300' WHEN page_count <= 400 THEN '301-400'
        WHEN page_count <= 500 THEN '401-500' ELSE '>500'
    END AS page_range,
    count(*) AS number_of_books, avg(max_weeks_on_list) AS avg_weeks_on_list, avg(average_rating) AS avg_rating,
    CAST(sum(ratings_count) AS BIGINT) AS total_ratings
FROM {{rows catalogued_books}}
WHERE page_count IS NOT NULL
GROUP BY ALL
