WITH debuts AS (
    SELECT author, isbn13, bestseller_date AS first_bestseller_date, title AS book_title
    FROM {{rows bestseller_stream_upsert}}
    WHERE weeks_on_list = 1
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY bestseller_date NULLS FIRST, title NULLS FIRST, isbn13) = 1
),
editions AS (
    SELECT author, title AS edition_title, publish_date AS edition_date
    FROM {{rows book_edition_stream_upsert}}, unnest(authors) AS listed(author)
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY publish_date DESC NULLS LAST, title NULLS FIRST) = 1
),
volumes AS (
    SELECT author, title AS volume_title, published_date AS volume_date
    FROM {{rows book_volumes}}, unnest(authors) AS listed(author)
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY published_date DESC NULLS LAST, title NULLS FIRST) = 1
)
SELECT * FROM debuts LEFT JOIN editions USING (author) LEFT JOIN volumes USING (author)
