SELECT * FROM {{rows video_metrics_load}}
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY video_id)
