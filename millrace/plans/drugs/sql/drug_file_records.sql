SELECT split_part(file_path, '/', 4) AS folder, landed_at, file_id, n, r,
    TRY_CAST(array_to_string(string_split(file_path, '/')[6:8], '-') AS DATE) AS file_date
FROM (SELECT *, {{json body}} AS doc FROM drug_files), {{each doc}} AS records(r, n)
