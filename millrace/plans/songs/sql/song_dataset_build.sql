WITH tracks AS (
    SELECT row_number() OVER (ORDER BY landed_at, file_id, n) - 1 AS track_number, r->>'name' AS song_title,
        r->>'$.artist.name' AS artist, {{whole r->>'listeners'}} AS listeners
    FROM {{files chart_tracks}}, {{each doc->'$.tracks.track'}} AS tracks(r, n)
),
cities AS (
    SELECT r->>'city' AS city, {{number r->>'temperature_F'}} AS temperature_f, r->>'weather' AS weather_main
    FROM {{files city_weather}}, {{each doc}} AS cities(r, n)
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
),
lyrics AS (
    SELECT r->>'title' AS song_title, r->>'artist' AS artist, [
        line FOR line IN [regexp_replace(raw, '^\s+|\s+$', '', 'g') FOR raw IN string_split(r->>'lyrics', chr(10))]
        IF NOT regexp_matches(lower(line),
            '^$|^\[.*\]$|translation|contributor|read more|lyrics|embed|you might also like')
    ] AS lines
    FROM {{files lyrics}}, {{each doc}} AS lyrics(r, n)
    QUALIFY row_number() OVER (PARTITION BY song_title, artist ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
)
SELECT tracks.*, city, temperature_f, weather_main,
    if(len(lines) > 0, array_to_string(lines[:3], chr(10)), 'Lyrics preview unavailable.') AS lyrics_preview
FROM tracks
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY city) - 1 AS turn, count(*) OVER () AS turns FROM cities)
    ON turn = track_number % turns
LEFT JOIN lyrics USING (song_title, artist)
