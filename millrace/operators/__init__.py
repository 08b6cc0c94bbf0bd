"""Reusable, subject-agnostic DataFrame transformations.

They are designed for skewed keys: none sends all rows of a key to a single task.
"""
