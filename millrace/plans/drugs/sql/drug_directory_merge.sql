SELECT r->>'product_ndc' AS product_ndc, r->>'generic_name' AS generic_name, r->>'brand_name' AS brand_name,
    r->>'labeler_name' AS labeler_name, r->>'dosage_form' AS dosage_form,
    if(json_type(r->'route') = 'ARRAY', coalesce(array_to_string(r->>'$.route[*]', ','), ''), NULL) AS route,
    r->>'marketing_category' AS marketing_category,
    {{compact_date r->>'marketing_start_date'}} AS marketing_start_date, file_date
FROM {{rows drug_file_records}}
WHERE folder = 'ndc-directory'
QUALIFY product_ndc IS NULL OR row_number() OVER (PARTITION BY product_ndc ORDER BY landed_at, file_id, n) = 1
