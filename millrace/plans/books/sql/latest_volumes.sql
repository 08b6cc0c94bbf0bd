SELECT * EXCLUDE (ingest_date) FROM {{rows book_volumes}}
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY isbn13)
