SELECT file_id, r->>'company' AS company, r->>'ticker' AS ticker, r->>'title' AS title, r->>'source' AS source,
    r->>'url' AS url, {{instant r->>'publishedAt'}} AS published_at, coalesce(sector, 'Other') AS category
FROM (SELECT * FROM {{files company_news}}, {{each doc}} AS articles(r, n))
LEFT JOIN {{rows ticker_sectors}} AS sectors ON sectors.ticker = (r->>'ticker')
WHERE company IS NOT NULL AND (r->>'ticker') IS NOT NULL AND title IS NOT NULL AND published_at IS NOT NULL
