SELECT 'Washington DC' AS city, CAST({{instant r->>'$.properties.DATETIME'}} AS DATE) AS incident_date,
    strftime({{instant r->>'$.properties.DATETIME'}}, '%H:%M:%S') AS incident_time,
    r->>'$.properties.TYPE' AS description, r->>'$.properties.SOURCE' AS location,
    nullif({{number r->>'$.properties.LATITUDE'}}, 0) AS latitude,
    nullif({{number r->>'$.properties.LONGITUDE'}}, 0) AS longitude
FROM {{files incidents_dc}}, {{each doc->'features'}} AS features(r, n)
UNION ALL
SELECT 'New York City', CAST({{instant r->>'cmplnt_fr_dt'}} AS DATE),
    nullif(regexp_extract(r->>'cmplnt_fr_tm', '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), ''), r->>'pd_desc', r->>'boro_nm',
    nullif({{number r->>'latitude'}}, 0), nullif({{number r->>'longitude'}}, 0)
FROM {{files incidents_nyc}}, {{each doc}} AS complaints(r, n)
UNION ALL
SELECT 'National', make_date({{whole r->>'period'}}, 1, 1), NULL, r->>'intent', r->>'name', NULL, NULL
FROM {{files incidents_cdc}}, {{each doc}} AS figures(r, n)
