SELECT store_id, count(*) AS deal_count FROM {{rows game_catalog_load}} GROUP BY ALL
