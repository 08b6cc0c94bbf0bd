SELECT r->>'rarity' AS rarity, count(*) AS card_count
FROM {{files game_cards}}, {{each doc->'cards'}} AS cards(r, n)
GROUP BY ALL
