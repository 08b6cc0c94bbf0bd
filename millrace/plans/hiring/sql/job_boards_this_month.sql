SELECT source, count(*) AS job_count FROM {{rows job_postings_load}} WHERE posted_date LIKE '2025-05%' GROUP BY ALL
