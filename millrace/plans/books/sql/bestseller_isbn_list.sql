SELECT DISTINCT trim(coalesce(nullif(r->>'primary_isbn13', ''), r->>'primary_isbn10')) AS isbn
FROM {{messages bestsellers}}, {{each doc->'$[0].results.books'}} AS books(r, n)
WHERE isbn <> ''
