WITH paid AS (
    SELECT job_category, job_type, lower(regexp_extract(salary, '\d[\d,]*(\.\d+)?[kK]?')) AS written,
        {{number translate(written, ',k', '')}} * if(written LIKE '%k', 1000, 1) AS starting,
        regexp_extract_all(lower(salary), '[a-z]+') AS words
    FROM {{rows job_postings_load}}
)
SELECT job_category, job_type,
    CASE
        WHEN words && ['hour', 'hourly', 'hr'] THEN 'hour'
        WHEN words && ['day', 'daily'] THEN 'day'
        WHEN words && ['week', 'weekly'] THEN 'week'
        WHEN words && ['month', 'monthly'] THEN 'month'
        WHEN words && ['year', 'yearly', 'yr', 'annum', 'annual', 'annually'] OR starting >= 15000 THEN 'year'
        ELSE 'unstated'
    END AS pay_period,
    min(starting) AS min_salary, max(starting) AS max_salary, avg(starting) AS avg_salary
FROM paid
WHERE job_category IS NOT NULL AND job_type IS NOT NULL AND starting IS NOT NULL
GROUP BY ALL
