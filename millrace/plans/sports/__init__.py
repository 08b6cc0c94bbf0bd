"""Pipelines for sports events and their related videos, comments and searches.

Measures audience engagement by event, by region and over time. Reads ``sport_events``, ``video_snapshots``,
``video_comments``, ``trend_pulls`` and the ``teams`` feed. ``fixtures``, ``videos`` and ``searches`` validate
and cast those records. ``links`` matches videos to the teams and events mentioned in their titles, and search
scores to their event or team. ``timelines`` builds a daily time series for each event.
"""
