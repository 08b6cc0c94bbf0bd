WITH games AS (
    SELECT r FROM {{files match_odds}}, {{each doc->'data'}} AS games(r, n)
    WHERE (r->>'eventID') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r->>'eventID' ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
),
duels AS (
    SELECT r->>'leagueID' AS league_id, r->>'$.info.seasonWeek' AS season, player.value->>'teamID' AS team_id,
        {{whole stat.value->>'duels_won'}} AS won, {{whole stat.value->>'duels_attempted'}} AS attempted
    FROM games, unnest(map_entries({{object r->'$.results.game'}})) AS stats(stat),
        unnest(map_entries({{object r->'players'}})) AS players(player)
    WHERE stat.key = player.key AND stat.key NOT IN ('home', 'away')
)
SELECT league_id, season, team_id, CAST(sum(won) AS BIGINT) AS duels_won,
    CAST(sum(attempted) AS BIGINT) AS duels_attempted,
    ((20000 * duels_won + duels_attempted) // (2 * duels_attempted)) / 100 AS duel_win_percentage
FROM duels
WHERE won IS NOT NULL AND attempted IS NOT NULL
GROUP BY league_id, season, team_id
HAVING duels_attempted > 0
