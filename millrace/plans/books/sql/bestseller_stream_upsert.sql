SELECT
    trim(replace(coalesce(nullif(r->>'primary_isbn13', ''), nullif(r->>'isbn13', ''), r->>'$.isbns[0].isbn13'),
        '-', '')) AS isbn13,
    CAST({{instant r->>'_bestseller_date'}} AS DATE) AS bestseller_date,
    coalesce(nullif(r->>'_list_name_from_api', ''), r->>'_list_name_encoded') AS list_name,
    {{whole r->>'rank'}} AS rank, CAST(publish_time AS DATE) AS ingest_date,
    {{whole r->>'weeks_on_list'}} AS weeks_on_list, r->>'title' AS title, r->>'author' AS author,
    r->>'publisher' AS publisher
FROM {{messages bestsellers}}, {{each doc->'$[0].results.books'}} AS books(r, n)
WHERE isbn13 <> ''
QUALIFY row_number() OVER (
    PARTITION BY isbn13, bestseller_date, list_name, rank, ingest_date
    ORDER BY publish_time DESC, message_id DESC, n DESC
) = 1
