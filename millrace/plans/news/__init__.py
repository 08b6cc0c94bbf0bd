"""Sentiment analysis of articles from three news sources.

Tracks the sentiment of each source over time. The ``news_a``, ``news_b`` and ``news_c`` feeds are unioned, and
their text is normalized before scoring. There are two scores: one from short word lists, and one from a
polarity model that accounts for intensifiers and negation.
"""
