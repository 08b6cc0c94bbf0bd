SELECT * FROM {{rows game_catalog_load}}
WHERE value_score IS NOT NULL
ORDER BY value_score DESC, title NULLS FIRST, store_id NULLS FIRST, normal_price NULLS FIRST, sale_price NULLS FIRST
LIMIT 5
