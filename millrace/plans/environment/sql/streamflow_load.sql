WITH readings AS (
    SELECT gauge->>'$.siteCode[0].value' AS site_id, {{instant r->>'dateTime'}} AS observed_at,
        gauge->>'siteName' AS site_name, {{number gauge->>'$.geoLocation.geogLocation.latitude'}} AS latitude,
        {{number gauge->>'$.geoLocation.geogLocation.longitude'}} AS longitude,
        {{number r->>'value'}} AS streamflow_cfs
    FROM (SELECT *, doc->'$.value.timeSeries[0].sourceInfo' AS gauge FROM {{files streamflow}}),
        {{each doc->'$.value.timeSeries[0].values[0].value'}} AS readings(r, n)
    WHERE site_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, observed_at ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
)
SELECT *, lag(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY observed_at) AS previous_cfs FROM readings
