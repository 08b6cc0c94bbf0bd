WITH answers AS (
    SELECT landed_at, file_id, doc->'response' AS r,
        list_sort([
            struct_pack(rank := -{{whole lineup->>'played'}}, formation := lineup->>'formation')
            FOR lineup IN {{list r->'lineups'}} IF {{whole lineup->>'played'}} >= 10
        ])[1] AS main
    FROM {{files club_stats}}
)
SELECT r->>'$.league.name' AS league, {{whole r->>'$.league.season'}} AS season,
    {{whole r->>'$.team.id'}} AS team_id, r->>'$.team.name' AS team_name,
    {{whole r->>'$.fixtures.played.total'}} AS played, {{whole r->>'$.fixtures.wins.total'}} AS wins,
    {{whole r->>'$.goals.for.total.total'}} AS goals_for,
    {{whole r->>'$.goals.against.total.total'}} AS goals_against, goals_for / nullif(played, 0) AS goals_per_game,
    coalesce(list_sort([
        struct_pack(segment := if(entry.key = '', 'unknown_time', entry.key), total := {{whole entry.value->>'total'}})
        FOR entry IN map_entries({{object r->'$.goals.for.minute'}})
    ]), []) AS goal_minutes,
    coalesce(list_sort([
        struct_pack(segment := if(entry.key = '', 'unknown_time', entry.key), total := {{whole entry.value->>'total'}})
        FOR entry IN map_entries({{object r->'$.cards.yellow'}})
    ]), []) AS yellow_cards,
    answers.main.formation AS main_formation, -answers.main.rank AS main_formation_games
FROM answers
WHERE league IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league, season, team_id ORDER BY landed_at DESC, file_id DESC) = 1
