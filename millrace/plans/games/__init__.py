"""Pipelines for game deals, trading cards and characters.

Ranks deals by value and summarizes the card and character catalogues. The ``game_deals``, ``game_cards``
and ``game_characters`` feeds are independent of each other. Monetary values use decimal types so that
rounding to cents is exact.
"""
