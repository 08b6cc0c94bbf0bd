SELECT * EXCLUDE (categories)
FROM {{rows catalogued_books}}
WHERE len([category FOR category IN categories IF category ILIKE '%fiction%']) > 0
ORDER BY average_rating DESC NULLS LAST, ratings_count DESC NULLS LAST, isbn13
LIMIT 100
