SELECT * FROM {{rows video_metrics_load}}
