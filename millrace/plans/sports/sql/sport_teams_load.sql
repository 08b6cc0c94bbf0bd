SELECT r->>'idTeam' AS team_id, r->>'strTeam' AS team_name, r->>'strCountry' AS country,
    {{whole r->>'intFormedYear'}} AS founded
FROM {{files teams}}, {{each doc->'teams'}} AS teams(r, n)
WHERE team_id <> '' AND team_name <> ''
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
