"""Bestseller lists, enriched from a retail and a library catalogue.

Reports cover bestseller performance, reader ratings and availability. The topics ``bestsellers``, ``volumes``
and ``editions`` each populate one table, with ``isbn13`` as the join key. Items without an ISBN are skipped
and counted. Each table keeps one version of an item per ingest date, so same-day corrections overwrite it
while history across days is preserved.
"""
