SELECT company_name, source, posted_date[:7] AS month, job_category, count(*) AS job_count,
    avg(({{number regexp_extract(replace(salary, '$', ''), '^[\d.]+')}}
        + {{number regexp_extract(replace(salary, '$', ''), '- ([\d.]+)$', 1)}}) / 2) AS avg_salary
FROM {{rows job_postings_load}}
WHERE posted_date IS NOT NULL
GROUP BY ALL
