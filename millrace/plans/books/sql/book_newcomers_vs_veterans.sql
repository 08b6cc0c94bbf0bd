WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY weeks_on_list NULLS FIRST, isbn13) <= 3 AS is_new
    FROM {{rows bestseller_profiles}}, unnest(categories) AS listed(category)
    WHERE average_rating IS NOT NULL AND page_count IS NOT NULL
)
SELECT category, count(DISTINCT title) AS num_books,
    avg(average_rating) FILTER (is_new) AS avg_rating_newcomers,
    avg(average_rating) FILTER (NOT is_new) AS avg_rating_veterans,
    avg(page_count) FILTER (is_new) AS avg_pages_newcomers,
    avg(page_count) FILTER (NOT is_new) AS avg_pages_veterans
FROM entries
GROUP BY category
HAVING num_books > 1
