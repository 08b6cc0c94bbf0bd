SELECT r->>'name' AS name, array_to_string(r->>'$.tvShows[*]', ', ') AS tv_shows,
    array_to_string(r->>'$.videoGames[*]', ', ') AS video_games
FROM {{files game_characters}}, {{each doc->'data'}} AS characters(r, n)
WHERE tv_shows <> '' AND video_games <> ''
