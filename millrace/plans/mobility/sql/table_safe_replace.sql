WITH totals AS (
    SELECT count(*) AS all_rows, count({{whole vol}}) AS with_volume,
        count(*) FILTER (coalesce(vol, '') = '') + count({{whole vol}}) AS good_rows,
        CAST(sum({{whole vol}}) AS BIGINT) AS total_vol
    FROM traffic_counts
)
SELECT CAST(1 AS BIGINT) AS load_number, 'replaced' AS status, good_rows AS input_rows, good_rows AS table_rows,
    total_vol
FROM totals
UNION ALL SELECT 2, if(good_rows = all_rows, 'replaced', 'failed'), all_rows, good_rows, total_vol FROM totals
UNION ALL SELECT 3, 'replaced', with_volume, with_volume, total_vol FROM totals
