SELECT poll_id, agency AS transit_system, if(feed = 'train_positions', 'position', 'prediction') AS data_type,
    coalesce(r->>'$.relationships.route.data.id', r->>'Line', r->>'rt', route_name) AS route_id,
    coalesce(r->>'$.relationships.stop.data.id', r->>'LocationCode', r->>'staId', r->>'nextStaId') AS station_id,
    coalesce(r->>'LocationName', r->>'staNm', r->>'nextStaNm') AS station_name,
    coalesce(r->>'$.relationships.vehicle.data.id', r->>'rn') AS vehicle_id,
    {{whole coalesce(r->>'$.attributes.direction_id', r->>'trDr')}} AS direction_id,
    CASE
        WHEN feed <> 'rail_predictions' THEN {{instant coalesce(r->>'$.attributes.arrival_time', r->>'arrT')}}
        WHEN (r->>'Min') IN ('ARR', 'BRD') THEN polled_at
        WHEN regexp_full_match(r->>'Min', '\d+') THEN polled_at + to_minutes(CAST(r->>'Min' AS BIGINT))
    END AS arrival_time,
    {{instant r->>'$.attributes.departure_time'}} AS departure_time,
    CASE feed
        WHEN 'predictions' THEN r->>'$.attributes.status'
        WHEN 'train_arrivals'
            THEN if((r->>'isApp') = '1', 'Approaching;', '') || if((r->>'isSch') = '1', 'Scheduled;', '')
        WHEN 'train_positions'
            THEN if((r->>'isApp') = '1', 'Approaching;', '') || if((r->>'isDly') = '1', 'Delayed;', '')
    END AS status,
    {{number r->>'lat'}} AS latitude, {{number r->>'lon'}} AS longitude, polled_at AS recorded_at,
    CASE feed
        WHEN 'predictions' THEN r->>'id'
        WHEN 'rail_predictions'
            THEN concat(r->>'LocationCode', '-', r->>'Car', '-', r->>'DestinationCode', '-', r->>'Min')
    END AS prediction_id,
    if(feed = 'train_positions', r->>'heading', NULL) AS heading
FROM {{rows poll_records}}
WHERE feed <> 'routes' AND (feed <> 'predictions' OR (r->>'id') IS NOT NULL)
