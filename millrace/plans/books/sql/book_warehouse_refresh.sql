WITH received AS (
    SELECT topic, CAST(publish_time AS DATE) AS ingest_date, doc,
        coalesce(if(topic = 'bestsellers', {{list doc->'$[0].results.books'}}, {{list doc}}), []) AS elements
    FROM {{rows decoded_messages}}
    WHERE topic IN ('bestsellers', 'volumes', 'editions')
),
judged AS (
    SELECT topic, ingest_date,
        CASE topic
            WHEN 'bestsellers'
                THEN coalesce(nullif(r->>'primary_isbn13', ''), nullif(r->>'isbn13', ''), r->>'$.isbns[0].isbn13')
            WHEN 'editions' THEN [isbn FOR isbn IN (r->>'$.identifiers.isbn_13[*]') IF isbn <> ''][1]
            ELSE [(id->>'identifier') FOR id IN json_extract(r, '$.volumeInfo.industryIdentifiers[*]')
                IF (id->>'type') = 'ISBN_13'][1]
        END AS own,
        trim(replace(own, '-', '')) <> '' OR (topic <> 'bestsellers' AND length(trim(r->>'_queried_isbn')) = 13) AS kept
    FROM (SELECT topic, ingest_date, unnest(elements) AS r FROM received)
),
facts AS (
    SELECT topic, ingest_date, 'message' AS fact, doc IS NULL AS is_bad FROM received
    UNION ALL SELECT topic, ingest_date, 'item', kept IS NOT TRUE FROM judged
    UNION ALL SELECT 'bestsellers', ingest_date, 'row', false FROM {{rows bestseller_stream_upsert}}
    UNION ALL SELECT 'volumes', ingest_date, 'row', false FROM {{rows book_volume_stream_upsert}}
    UNION ALL SELECT 'editions', ingest_date, 'row', false FROM {{rows book_edition_stream_upsert}}
)
SELECT topic, ingest_date, count(*) FILTER (fact = 'message') AS messages,
    count(*) FILTER (fact = 'message' AND is_bad) AS undecodable_messages, count(*) FILTER (fact = 'item') AS items,
    count(*) FILTER (fact = 'item' AND is_bad) AS skipped_items, count(*) FILTER (fact = 'row') AS rows_stored
FROM facts
GROUP BY ALL
