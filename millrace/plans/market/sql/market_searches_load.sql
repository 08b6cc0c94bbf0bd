SELECT file_id, {{whole r->>'position'}} AS position, r->>'query' AS query,
    {{number r->>'search_volume'}} AS search_volume, {{instant r->>'start_date'}} AS start_date,
    {{number r->>'time_active_minutes'}} AS time_active_minutes,
    r->>'$.categories[*]' AS categories, r->>'$.keywords[*]' AS keywords
FROM {{files hot_searches}}, {{each doc->'trends'}} AS trends(r, n)
