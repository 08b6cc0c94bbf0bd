"""Daily transit ridership and road traffic for a borough, joined with weather data.

Shows how weather, month and day type affect travel. ``ridership_hours`` and ``traffic_counts`` are large, so they
are aggregated to one row per day before further processing. The ``daily_weather`` feed has gaps and overlaps, and
is deduplicated to the latest record per date.
"""
