SELECT entries.* EXCLUDE (publisher, weeks_on_list), list_price, buy_link, epub_available,
    item->>'$.saleInfo.listPrice.currencyCode' AS currency, item->>'$.saleInfo.saleability' AS saleability,
    item->>'$.accessInfo.viewability' AS viewability
FROM {{rows bestseller_stream_upsert}} AS entries JOIN {{rows latest_volumes}} USING (isbn13)
WHERE list_price IS NOT NULL OR buy_link IS NOT NULL OR epub_available
ORDER BY bestseller_date DESC NULLS LAST, rank NULLS FIRST, isbn13, list_name NULLS FIRST, ingest_date
LIMIT 100
