"""Data lake ingestion and data quality checks.

Run these jobs to detect a broken source before its downstream tables go stale. They ingest raw files, validate
CSV headers against the expected columns, count malformed JSON files per feed, and route undecodable messages
to a dead-letter table with the failure reason.
"""
