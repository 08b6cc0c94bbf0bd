SELECT 'jobs_a' AS source, r->>'title' AS job_title, r->>'description' AS job_description,
    r->>'redirect_url' AS job_url, r->>'created' AS posted_date, r->>'$.category.label' AS job_category,
    r->>'contract_time' AS job_type, r->>'$.company.display_name' AS company_name,
    nullif(concat('$' || {{whole r->>'salary_min'}}, ' - ', '$' || {{whole r->>'salary_max'}}), ' - ') AS salary
FROM {{files jobs_a}}, {{each doc}} AS jobs(r, n)
UNION ALL
SELECT 'jobs_b', r->>'title', r->>'snippet', r->>'link', r->>'updated', r->>'type', r->>'type', r->>'company',
    r->>'salary'
FROM {{files jobs_b}}, {{each doc}} AS jobs(r, n)
UNION ALL
SELECT 'jobs_c', r->>'name', r->>'contents', r->>'$.refs.landing_page', r->>'publication_date',
    r->>'$.categories[0].name', NULL, r->>'$.company.name', NULL
FROM {{files jobs_c}}, {{each doc}} AS jobs(r, n)
