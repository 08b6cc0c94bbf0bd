SELECT job_category,
    row_number() OVER (
        PARTITION BY job_category ORDER BY count(*) DESC, company_name NULLS FIRST, source
    ) AS place,
    company_name, source, count(*) AS total_postings
FROM {{rows job_postings_load}}
WHERE posted_date LIKE '2025-05%'
GROUP BY job_category, company_name, source
QUALIFY place <= 10
