"""Power plant carbon emissions by state.

Identifies states that depend on coal or exceed the national average carbon intensity. Reads the
``fuel_emissions``, ``carbon`` and ``state_weather`` feeds. Their casing is inconsistent, so fuel matching and
cross-feed state matching are case-insensitive.
"""
