SELECT r->>'$.openfda.product_ndc[0]' AS product_ndc,
    {{compact_date r->>'recall_initiation_date'}} AS recall_initiation_date,
    r->>'classification' AS classification, r->>'status' AS status, r->>'state' AS state, r->>'country' AS country,
    r->>'recalling_firm' AS recalling_firm, r->>'reason_for_recall' AS reason_for_recall,
    {{compact_date r->>'termination_date'}} AS termination_date
FROM {{rows drug_file_records}}
WHERE folder = 'recall-enforcements'
QUALIFY product_ndc IS NULL OR recall_initiation_date IS NULL
    OR row_number() OVER (PARTITION BY product_ndc, recall_initiation_date ORDER BY landed_at, file_id, n) = 1
