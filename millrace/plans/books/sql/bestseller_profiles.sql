SELECT entries.* EXCLUDE (publisher), subjects, categories, average_rating, ratings_count, list_price, epub_available,
    coalesce(nullif(page_count, 0), nullif(number_of_pages, 0)) AS page_count,
    list_price IS NOT NULL OR buy_link IS NOT NULL OR epub_available IS TRUE AS is_available
FROM {{rows bestseller_stream_upsert}} AS entries
LEFT JOIN {{rows latest_volumes}} USING (isbn13)
LEFT JOIN {{rows latest_editions}} USING (isbn13)
