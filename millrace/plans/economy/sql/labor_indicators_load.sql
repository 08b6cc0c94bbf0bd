WITH figures AS (
    SELECT s->>'seriesID' AS series_id, {{whole r->>'year'}} AS year, r->>'period' AS period,
        r->>'periodName' AS month, {{number r->>'value'}} AS value
    FROM {{files labor_series}}, {{each doc->'$.Results.series'}} AS series(s, m), {{each s->'data'}} AS data(r, n)
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period ORDER BY landed_at DESC, file_id DESC, m DESC, n DESC
    ) = 1
)
SELECT jobs.series_id, year, period, prices.month,
    CASE jobs.series_id WHEN 'EMP1' THEN 'Total Nonfarm Employment' WHEN 'EMP6' THEN 'Manufacturing Employment'
        WHEN 'EMP7' THEN 'Leisure and Hospitality Employment' ELSE 'Unknown' END AS industry,
    jobs.value AS employment_level, prices.value AS cpi_value, rates.value AS unemployment_rate
FROM figures AS jobs JOIN figures AS prices USING (year, period) JOIN figures AS rates USING (year, period)
WHERE jobs.series_id LIKE 'EMP%' AND prices.series_id = 'CPI0' AND rates.series_id = 'UNR3'
