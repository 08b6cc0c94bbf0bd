SELECT r->>'ticker' AS ticker, r->>'category' AS sector
FROM {{files sectors}}, {{each doc}} AS sectors(r, n)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
