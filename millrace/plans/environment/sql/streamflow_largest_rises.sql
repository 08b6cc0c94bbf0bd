SELECT site_id, observed_at, streamflow_cfs, previous_cfs,
    100 * (streamflow_cfs - previous_cfs) / previous_cfs AS percent_change
FROM {{rows streamflow_load}}
WHERE streamflow_cfs IS NOT NULL AND previous_cfs <> 0
ORDER BY round(percent_change, 6) DESC, site_id, observed_at
LIMIT 10
