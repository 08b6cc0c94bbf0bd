"""Pipelines for hourly weather, air quality, river gauge and disaster data.

Reports on conditions during streamflow increases, high pollution and disasters. ``weather_pulls`` contains
overlapping API responses with parallel arrays, deduplicated to the latest entry per location and hour. The
``streamflow`` and ``disasters`` feeds are joined to it on exact coordinates.
"""
