WITH names AS (
    SELECT r->>'id' AS id, r->>'name' AS name
    FROM {{files genres}}, {{each doc->'genres'}} AS genres(r, n)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
)
SELECT if(topic = 'movies_now', 'Now Playing', 'Top Rated') AS movie_group,
    coalesce(r->>'tmdb_id', r->>'movie_id') AS movie_id, r->>'title' AS title,
    CAST({{instant r->>'release_date'}} AS DATE) AS release_date,
    [named[id] FOR id IN (r->>'$.genre_ids[*]') IF named[id] IS NOT NULL] AS genres,
    {{number translate(r->>'box_office', '$,', '')}} AS box_office_value,
    {{number r->>'imdb_rating'}} AS imdb_rating, r->>'awards' AS awards,
    [struct_pack(source_id := {{whole s->>'id'}}, source_name := s->>'name', type := s->>'type', region := s->>'region')
        FOR s IN json_extract(r, '$.sources[*]')] AS streaming_sources
FROM {{rows decoded_messages}}, {{each doc}} AS movies(r, n), (SELECT map(list(id), list(name)) AS named FROM names)
WHERE topic IN ('movies_now', 'movies_top') AND movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, movie_id ORDER BY publish_time DESC, message_id DESC, n DESC) = 1
