"""Arrival predictions and vehicle positions from three transit agencies.

Compares wait times and reliability across systems. ``transit_polls`` holds API responses in five formats, defined
in ``feeds``. Redelivered polls are deduplicated, and malformed or error responses are rejected. Wait time is the
number of whole minutes from the poll to a predicted arrival.
"""
