WITH articles AS (
    SELECT 'news_a' AS source, r, r->>'pubDate' AS published
    FROM {{files news_a}}, {{each doc->'results'}} AS articles(r, n)
    UNION ALL
    SELECT 'news_b', r, r->>'publishedAt' FROM {{files news_b}}, {{each doc->'articles'}} AS articles(r, n)
    UNION ALL
    SELECT 'news_c', r, r->>'published_at' FROM {{files news_c}}, {{each doc->'data'}} AS articles(r, n)
),
cleaned AS (
    SELECT *, [
        regexp_replace(lower(regexp_replace(regexp_replace(coalesce(words, ''), 'http\S+', '', 'g'),
            '[^A-Za-z0-9\s]', '', 'g')), '^\s+|\s+$', '', 'g')
        FOR words IN [r->>'title', r->>'description']
    ] AS texts
    FROM articles
)
SELECT source, texts[1] AS title, texts[2] AS description, {{instant published}} AS published_at FROM cleaned
