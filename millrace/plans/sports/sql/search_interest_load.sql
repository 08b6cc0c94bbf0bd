SELECT pull_id, kind, entry.key AS keyword,
    CAST(if(kind = 'over_time', {{instant r->>'date'}}, fetched_at) AS DATE) AS date,
    if(kind = 'by_region', r->>'geoName', NULL) AS region, {{whole entry.value->>'$'}} AS interest_score,
    related_event_id, related_team_id
FROM (SELECT *, {{json body}} AS doc FROM trend_pulls WHERE kind IN ('over_time', 'by_region')),
    {{each doc}} AS elements(r, n), unnest(map_entries({{object r}})) AS entries(entry)
WHERE keyword NOT IN ('date', 'geoName', 'isPartial') AND interest_score IS NOT NULL AND date IS NOT NULL
    AND (kind = 'over_time' OR region <> '')
