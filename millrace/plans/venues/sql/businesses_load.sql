SELECT file_id, r->>'name' AS name, {{number r->>'rating'}} AS rating, {{whole r->>'review_count'}} AS review_count,
    coalesce(array_to_string(r->>'$.categories[*].title', ','), '') AS categories,
    coalesce(array_to_string(r->>'$.location.display_address[*]', ' '), '') AS address,
    r->>'$.location.city' AS city, r->>'$.location.zip_code' AS zip_code,
    {{number r->>'$.coordinates.latitude'}} AS latitude, {{number r->>'$.coordinates.longitude'}} AS longitude,
    coalesce(r->>'price', '') AS price, coalesce((r->>'is_closed') = 'true', false) AS is_closed
FROM {{files businesses}}, {{each doc->'businesses'}} AS businesses(r, n)
