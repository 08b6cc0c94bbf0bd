WITH works AS (SELECT * FROM {{rows culture_works_load}} WHERE year IS NOT NULL),
media AS (
    SELECT year, medium AS top_medium FROM works WHERE kind = 'artwork' GROUP BY year, medium
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, medium NULLS FIRST) = 1
)
SELECT year, count(*) FILTER (kind = 'book') AS book_count, count(*) FILTER (kind = 'artwork') AS artwork_count,
    count(*) FILTER (kind = 'music') AS music_count, count(*) AS total_works, top_medium,
    row_number() OVER (ORDER BY total_works DESC, year) = 1 AS is_peak
FROM works LEFT JOIN media USING (year)
GROUP BY year, top_medium
