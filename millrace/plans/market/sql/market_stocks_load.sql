SELECT file_id, ticker, CAST(epoch_ms({{whole bar->>'t'}}) AS DATE) AS date, {{number bar->>'o'}} AS open,
    {{number bar->>'h'}} AS high, {{number bar->>'l'}} AS low, {{number bar->>'c'}} AS close,
    {{whole bar->>'v'}} AS volume, high - low AS daily_range, coalesce(sector, 'Other') AS category,
    landed_at AS loaded_at
FROM (SELECT *, doc->>'ticker' AS ticker, doc->'$.results[0]' AS bar FROM {{files stocks}})
LEFT JOIN {{rows ticker_sectors}} USING (ticker)
WHERE ticker IS NOT NULL AND date IS NOT NULL
