SELECT state, year, coal_emissions, total_emissions, coal_percent
FROM {{rows emissions_fuel_summary}}
WHERE coal_percent IS NOT NULL
ORDER BY round(coal_percent, 6) DESC, state NULLS FIRST, year NULLS FIRST
LIMIT 10
