WITH newest AS (
    SELECT feed, if(feed = 'county_crime', cells[2:], cells) AS figures, figures[1] AS county
    FROM {{rows csv_lines}}
    WHERE n > 1 AND {{whole figures[2]}} = 2018
    QUALIFY row_number() OVER (PARTITION BY feed, county ORDER BY landed_at DESC, file_id DESC, n DESC) = 1
)
SELECT county, {{whole people.figures[3]}} AS population,
    CAST(coalesce(list_sum([{{whole cell}} FOR cell IN crime.figures[3:7]]), 0) AS BIGINT) AS total_crime,
    total_crime / nullif(population, 0) AS crime_rate
FROM newest AS people JOIN newest AS crime USING (county)
WHERE people.feed = 'county_people' AND crime.feed = 'county_crime'
