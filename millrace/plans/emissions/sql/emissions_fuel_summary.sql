WITH amounts AS (
    SELECT r->>'stateid' AS state, {{whole r->>'period'}} AS year, lower(r->>'fuelid') AS fuel,
        {{number r->>'co2-thousand-metric-tons'}} AS amount
    FROM {{files fuel_emissions}}, {{each doc}} AS records(r, n)
)
SELECT state, year, coalesce(sum(amount) FILTER (fuel = 'coal'), 0) AS coal_emissions,
    coalesce(sum(amount) FILTER (fuel = 'ng'), 0) AS gas_emissions,
    coalesce(sum(amount) FILTER (fuel = 'pet'), 0) AS petroleum_emissions,
    coalesce(sum(amount) FILTER (fuel = 'oth'), 0) AS other_emissions, sum(amount) AS total_emissions,
    if(total_emissions > 0, 100 * coal_emissions / total_emissions, NULL) AS coal_percent
FROM amounts
GROUP BY state, year
