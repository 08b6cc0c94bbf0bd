WITH weekdays AS (
    SELECT transit_system, day_type, hour_of_day, transit_system || '-' || station_id AS station_code, station_name,
        isodow(recorded_at) AS weekday, count(*) AS predictions, count(DISTINCT vehicle_id) AS vehicles
    FROM {{rows transit_analysis_view}}
    WHERE arrival_time IS NOT NULL AND station_id IS NOT NULL AND hour_of_day IN (8, 12, 17)
        AND recorded_at > TIMESTAMPTZ '2025-05-10 00:00:00+00'
    GROUP BY ALL
)
SELECT transit_system, day_type, hour_of_day, station_code, station_name,
    CAST(sum(predictions) AS BIGINT) AS total_predictions, CAST(sum(vehicles) AS BIGINT) AS total_vehicles,
    rank() OVER (PARTITION BY transit_system, day_type, hour_of_day ORDER BY total_predictions DESC) AS station_rank
FROM weekdays
GROUP BY transit_system, day_type, hour_of_day, station_code, station_name
QUALIFY station_rank <= 5
