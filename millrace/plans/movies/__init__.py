"""Comparison of now-playing and all-time top-rated movies.

Compares the two groups by genre, rating, box office revenue and streaming reach. Reads the ``movies_now`` and
``movies_top`` topics, keeps the latest version of each movie, and looks up genre names in the ``genres``
feed.
"""
