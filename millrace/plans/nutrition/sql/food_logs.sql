SELECT r->>'food_name' AS food_name, {{number r->>'nf_calories'}} AS calories, {{number r->>'nf_protein'}} AS protein
FROM {{files food_logs}}, {{each doc->'foods'}} AS foods(r, n)
