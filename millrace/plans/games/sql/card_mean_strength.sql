SELECT avg({{number r->>'power'}}) AS avg_power, avg({{number r->>'toughness'}}) AS avg_toughness
FROM {{files game_cards}}, {{each doc->'cards'}} AS cards(r, n)
WHERE regexp_full_match(r->>'power', '\d+') AND regexp_full_match(r->>'toughness', '\d+')
