SELECT company_name, count(*) AS job_count
FROM {{rows job_postings_load}}
WHERE TRY_CAST(posted_date[:10] AS DATE) BETWEEN '2025-05-09' AND '2025-05-16'
GROUP BY ALL
