"""Pipelines for the food catalogue, food logs and exercises.

Identifies high-protein foods and suggests exercises to pair with them. Reads the ``foods``, ``food_logs`` and
``exercises`` feeds. Logs have no catalogue ID, so each log is joined to every food whose description is a
substring of the logged name.
"""
