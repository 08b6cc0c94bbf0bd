SELECT isbn13, subjects, number_of_pages FROM {{rows book_edition_stream_upsert}}
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY isbn13)
