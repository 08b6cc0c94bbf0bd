SELECT
    coalesce(
        nullif(trim(replace([isbn FOR isbn IN (r->>'$.identifiers.isbn_13[*]') IF isbn <> ''][1], '-', '')), ''),
        if(length(trim(r->>'_queried_isbn')) = 13, trim(r->>'_queried_isbn'), NULL)
    ) AS isbn13,
    CAST(publish_time AS DATE) AS ingest_date, r->>'title' AS title,
    nullif([name FOR name IN (r->>'$.authors[*].name') IF name <> ''], []) AS authors,
    nullif([name FOR name IN (r->>'$.publishers[*].name') IF name <> ''], []) AS publishers,
    nullif([name FOR name IN (r->>'$.subjects[*].name') IF name <> ''], []) AS subjects,
    r->>'publish_date' AS publish_date, {{whole r->>'number_of_pages'}} AS number_of_pages,
    coalesce(nullif(r->>'$.cover.large', ''), nullif(r->>'$.cover.medium', ''), nullif(r->>'$.cover.small', ''))
        AS cover_url
FROM {{messages editions}}, {{each doc}} AS editions(r, n)
WHERE isbn13 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isbn13, ingest_date ORDER BY publish_time DESC, message_id DESC, n DESC) = 1
