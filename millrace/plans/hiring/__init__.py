"""Pipelines for postings from three job boards.

Reports on hiring activity and salaries. The ``jobs_a``, ``jobs_b`` and ``jobs_c`` feeds are conformed to a
single table. Dates and salaries are stored as strings because each board uses its own format; reports parse
the values they need.
"""
