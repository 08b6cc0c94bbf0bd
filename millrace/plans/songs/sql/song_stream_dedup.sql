SELECT message_id, doc->>'song_title' AS song_title, doc->>'artist' AS artist, doc->>'city' AS city,
    publish_time AS ingested_at, doc->>'weather_main' AS weather_main,
    {{number coalesce(doc->>'temperature_F', doc->>'temperature')}} AS temperature,
    CASE
        WHEN coalesce(words, '') = '' THEN 'Unknown'
        WHEN regexp_matches(words, 'love') THEN 'Romantic'
        WHEN regexp_matches(words, 'cry|tears') THEN 'Sad'
        WHEN regexp_matches(words, 'dance|party') THEN 'Energetic'
        WHEN regexp_matches(words, 'alone') THEN 'Lonely'
        WHEN regexp_matches(words, 'happy|smile') THEN 'Happy'
        WHEN regexp_matches(words, 'night|dark') THEN 'Mysterious'
        ELSE 'Neutral'
    END AS song_mood,
    CASE weather_main
        WHEN 'Clear' THEN 'Happy' WHEN 'Clouds' THEN 'Calm' WHEN 'Rain' THEN 'Melancholy' WHEN 'Snow' THEN 'Peaceful'
        WHEN 'Thunderstorm' THEN 'Angry' WHEN 'Drizzle' THEN 'Gloomy' WHEN 'Mist' THEN 'Sleepy'
        WHEN 'Fog' THEN 'Dreary' WHEN 'Haze' THEN 'Dreamy' ELSE 'Neutral'
    END AS weather_mood
FROM (SELECT *, lower(doc->>'lyrics_preview') AS words FROM {{messages songs}})
WHERE song_title IS NOT NULL
QUALIFY artist IS NULL OR city IS NULL OR row_number() OVER (
    PARTITION BY song_title, artist, city, date_trunc('minute', publish_time) ORDER BY publish_time, message_id
) = 1
