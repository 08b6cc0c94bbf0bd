SELECT DISTINCT year, title, creator AS author, artwork_count, music_count,
    artwork_count + music_count AS other_releases
FROM {{rows culture_works_load}} JOIN {{rows culture_year_output}} USING (year)
WHERE kind = 'book'
ORDER BY other_releases DESC, title NULLS LAST, author NULLS LAST, year
LIMIT 10
