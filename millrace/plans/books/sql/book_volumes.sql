WITH items AS (
    SELECT publish_time, message_id, n, r, r->'volumeInfo' AS info, trim(r->>'_queried_isbn') AS queried,
        [(id->>'identifier') FOR id IN {{list info->'industryIdentifiers'}} IF (id->>'type') = 'ISBN_13'][1] AS own,
        list_concat(
            [entry FOR entry IN map_entries({{object r}})
                IF entry.key NOT IN ('id', '_queried_isbn', 'volumeInfo', 'saleInfo', 'accessInfo')],
            [struct_pack(key := 'volumeInfo_' || entry.key, value := entry.value)
                FOR entry IN map_entries({{object info}})
                IF entry.key NOT IN ('title', 'authors', 'publishedDate', 'description', 'pageCount', 'categories',
                    'averageRating', 'ratingsCount', 'industryIdentifiers')]
        ) AS unmapped
    FROM {{messages volumes}}, {{each doc}} AS volumes(r, n)
)
SELECT if(length(queried) = 13, queried, trim(replace(own, '-', ''))) AS isbn13,
    CAST(publish_time AS DATE) AS ingest_date, info->>'title' AS title,
    nullif(info->>'$.authors[*]', []) AS authors, info->>'publishedDate' AS published_date,
    {{whole info->>'pageCount'}} AS page_count, nullif(info->>'$.categories[*]', []) AS categories,
    {{number info->>'averageRating'}} AS average_rating, {{whole info->>'ratingsCount'}} AS ratings_count,
    {{number r->>'$.saleInfo.listPrice.amount'}} AS list_price, r->>'$.saleInfo.buyLink' AS buy_link,
    TRY_CAST(r->>'$.accessInfo.epub.isAvailable' AS BOOLEAN) AS epub_available,
    if(len(unmapped) > 0, CAST(to_json(map_from_entries(unmapped)) AS VARCHAR), NULL) AS additional_metadata,
    r AS item
FROM items
WHERE isbn13 <> ''
QUALIFY row_number() OVER (PARTITION BY isbn13, ingest_date ORDER BY publish_time DESC, message_id DESC, n DESC) = 1
