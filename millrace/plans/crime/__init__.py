"""Firearm incidents from two cities and a national source, and county crime rates.

The feeds ``incidents_dc``, ``incidents_nyc`` and ``incidents_cdc`` are conformed to one table so that
locations and years can be compared. Records are not deduplicated, since most have no ID to identify duplicates
by. The CSV feeds ``county_people`` and ``county_crime`` are sharded, and the latest row per county and year
is kept.
"""
