SELECT 'book' AS kind, r->>'key' AS work_id, r->>'title' AS title, r->>'$.author_name[0]' AS creator,
    {{whole r->>'first_publish_year'}} AS year, NULL AS medium
FROM {{files library_works}}, {{each doc->'docs'}} AS works(r, n)
WHERE year >= 1950
UNION ALL
SELECT 'artwork', r->>'objectID', r->>'title', r->>'artistDisplayName', {{whole r->>'objectDate'}}, r->>'medium'
FROM {{files artworks}}, {{each doc}} AS works(r, n)
WHERE {{whole r->>'objectEndDate'}} >= 1950
UNION ALL
SELECT 'music', r->>'id', r->>'name', r->>'$.artists[0].name', {{whole (r->>'$.album.release_date')[:4]}} AS year, NULL
FROM {{files recordings}}, {{each doc->'$.tracks.items'}} AS works(r, n)
WHERE year >= 1950
