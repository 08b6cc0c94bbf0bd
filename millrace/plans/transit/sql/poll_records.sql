WITH polls AS (SELECT * FROM {{rows judged_polls}} WHERE accepted),
routes AS (
    SELECT *, unnest(coalesce({{list doc->'$.ctatt.route'}}, [doc->'$.ctatt.route'])) AS route
    FROM polls WHERE feed = 'train_positions'
),
elements AS (
    SELECT *, NULL AS route, unnest({{list doc->'data'}}) AS r FROM polls WHERE feed IN ('predictions', 'routes')
    UNION ALL
    SELECT *, NULL, unnest({{list doc->'Trains'}}) FROM polls WHERE feed = 'rail_predictions'
    UNION ALL
    SELECT *, NULL, unnest(coalesce({{list doc->'$.ctatt.eta'}}, [doc->'$.ctatt.eta']))
    FROM polls WHERE feed = 'train_arrivals'
    UNION ALL
    SELECT *, unnest(coalesce({{list route->'train'}}, [route->'train'])) FROM routes
)
SELECT poll_id, agency, feed, polled_at, route->>'$."@name"' AS route_name, r
FROM elements
WHERE json_type(r) = 'OBJECT'
