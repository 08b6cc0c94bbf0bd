"""Pipelines for analysing song plays by weather condition.

The ``songs`` topic often delivers the same play twice within seconds, so plays are deduplicated by song, artist,
city and minute. Separately, the ``chart_tracks``, ``lyrics`` and ``city_weather`` feeds are joined into one
dataset, with cities assigned to tracks round-robin.
"""
