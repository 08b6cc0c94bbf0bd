WITH states AS (
    SELECT state, year, coal_emissions, sum(coal_emissions) OVER (PARTITION BY state) AS overall
    FROM {{rows emissions_fuel_summary}} WHERE state IS NOT NULL
)
SELECT state, year, coal_emissions FROM states QUALIFY dense_rank() OVER (ORDER BY overall DESC, state) <= 5
