WITH counts AS (
    SELECT kind, coalesce(creator, 'N/A') AS name, count(*) AS works
    FROM {{rows culture_works_load}} WHERE year = 2020 GROUP BY ALL
),
creators AS (
    SELECT kind, coalesce(name, 'N/A') AS name, coalesce(works, 1) AS works
    FROM unnest(['book', 'artwork', 'music']) AS kinds(kind) LEFT JOIN counts USING (kind)
    WHERE EXISTS (FROM counts)
)
SELECT b.name AS author, a.name AS visual_artist, m.name AS music_artist, b.works * a.works * m.works AS works_released
FROM creators AS b, creators AS a, creators AS m
WHERE b.kind = 'book' AND a.kind = 'artwork' AND m.kind = 'music'
ORDER BY works_released DESC, author, visual_artist, music_artist
LIMIT 10
