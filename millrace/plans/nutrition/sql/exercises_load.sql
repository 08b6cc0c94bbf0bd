SELECT {{whole r->>'id'}} AS exercise_id, if(wanted IS NULL, r->>'$.category.name', wanted->>'name') AS name,
    if(wanted IS NULL, '', wanted->>'description') AS description, r->>'$.category.name' AS category,
    coalesce(array_to_string(r->>'$.equipment[*].name', ', '), '') AS equipment,
    coalesce(array_to_string(r->>'$.muscles[*].name', ', '), '') AS primary_muscles
FROM (
    SELECT r, [item FOR item IN json_extract(r, '$.translations[*]') IF (item->>'language') = '2'][1] AS wanted
    FROM {{files exercises}}, {{each doc->'results'}} AS exercises(r, n)
)
