SELECT pull_id, entry.key AS main_keyword, query_type, r->>'query' AS related_query, CAST(fetched_at AS DATE) AS date,
    if(ends_with(r->>'value', '%'), coalesce({{whole (r->>'value')[:-2]}}, 0), {{whole r->>'value'}}) AS interest_value
FROM (SELECT *, {{json body}} AS doc FROM trend_pulls WHERE kind = 'related'),
    unnest(map_entries({{object doc}})) AS entries(entry), unnest(['top', 'rising']) AS lists(query_type),
    {{each entry.value->query_type}} AS queries(r, n)
WHERE related_query <> '' AND (r->>'value') IS NOT NULL
