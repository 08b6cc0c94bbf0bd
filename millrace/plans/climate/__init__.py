"""City weather and air quality, joined with national GDP.

Reports show where economic growth coincides with clean air. The ``climate`` topic carries three message
types, each routed to its own table; the ``cities`` feed maps cities to countries. GDP is often revised, so the
latest value for each year is used, and growth is measured against the most recent earlier year with a value.
"""
