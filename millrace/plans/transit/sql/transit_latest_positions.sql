SELECT transit_system, vehicle_id, route_id, station_name AS nearest_station,
    CASE
        WHEN status LIKE '%Approaching%' THEN 'Approaching Station'
        WHEN status LIKE '%Delayed%' THEN 'Delayed'
        ELSE 'In Transit'
    END AS vehicle_status,
    struct_pack(lon := longitude, lat := latitude) AS geo_point, recorded_at
FROM {{rows transit_integrated_table}}
WHERE data_type = 'position' AND vehicle_id IS NOT NULL
QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY transit_system, vehicle_id)
    AND latitude IS NOT NULL AND longitude IS NOT NULL
