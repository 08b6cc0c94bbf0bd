SELECT transit_system, data_type, CAST(recorded_at AS DATE) AS recorded_date, dayofweek(recorded_at) + 1 AS day_of_week,
    count(*) AS row_count, count(arrival_time) AS view_rows, count(DISTINCT prediction_id) AS prediction_ids,
    count(DISTINCT heading) AS headings
FROM {{rows transit_movements}}
GROUP BY ALL
