SELECT event_id, ts, value, lag(value) OVER (ORDER BY ts, event_id NULLS FIRST, value) AS previous_value,
    100 * (value - previous_value) / nullif(previous_value, 0) AS percent_change
FROM events
WHERE ts IS NOT NULL AND isfinite(value)
