"""Local businesses, venue events and weather forecasts.

Reports on event hotspots and business category performance from the ``businesses``, ``venue_events``
and ``forecasts`` feeds. Businesses are joined to events on postal code, which is stored as a string to
preserve leading zeros, and to forecasts by coordinate proximity.
"""
