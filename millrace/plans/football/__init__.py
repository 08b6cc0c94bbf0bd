"""Pipelines for football club seasons, matches and betting markets.

Reports on club results, attack and defence. Reads the ``club_stats``, ``matches`` and ``match_odds`` feeds,
whose JSON objects are keyed by match minute, player, market or bookmaker. Because these keys are dynamic,
the objects are converted to arrays to keep the table schemas stable.
"""
