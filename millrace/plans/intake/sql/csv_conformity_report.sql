WITH formats(feed, expected, id_position) AS (VALUES
    ('stock_history', ['ticker', 'Date', 'Open', 'Close', 'Volume'], 1),
    ('county_people', ['county', 'year', 'population'], 1),
    ('county_crime', ['county', 'year', 'robbery', 'assault', 'burglary', 'larceny', 'vehicle_theft'], 2)
),
files AS (
    SELECT file_id, feed, landed_at, expected, coalesce(any_value(cells) FILTER (n = 1), []) AS names,
        count(*) FILTER (n > 1) AS row_count, count(*) FILTER (n > 1 AND cells[id_position] IS NULL) AS null_ids
    FROM lake_files JOIN formats USING (feed) LEFT JOIN {{rows csv_lines}} USING (file_id, feed, landed_at)
    GROUP BY ALL
)
SELECT file_id, feed, row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, file_id DESC) = 1 AS is_newest,
    list_sort([name FOR name IN expected IF NOT list_contains(names, name)]) AS missing_columns,
    list_sort([name FOR name IN names IF NOT list_contains(expected, name)]) AS extra_columns,
    row_count, null_ids,
    len(missing_columns) + len(extra_columns) + null_ids = 0 AND row_count > 0 AS is_valid
FROM files
