SELECT lower(r->>'state') AS state, {{number r->>'carbon_kg'}} AS carbon_kg,
    carbon_kg / nullif({{number r->>'electricity_value'}}, 0) AS intensity
FROM {{files carbon}}, {{each doc}} AS records(r, n)
