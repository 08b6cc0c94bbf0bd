SELECT file_id, feed, landed_at, n,
    [nullif(nullif(trim(cell, '"'), ''), 'N/A')
        FOR cell IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS cells
FROM lake_files, unnest(regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n')) WITH ORDINALITY AS lines(line, n)
WHERE feed IN ('stock_history', 'county_people', 'county_crime') AND line <> ''
