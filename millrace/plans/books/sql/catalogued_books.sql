SELECT isbn13, title, average_rating, ratings_count,
    coalesce(nullif(page_count, 0), nullif(number_of_pages, 0)) AS page_count, best_rank, max_weeks_on_list, categories
FROM {{rows latest_volumes}}
LEFT JOIN {{rows latest_editions}} USING (isbn13)
LEFT JOIN (
    SELECT isbn13, min(rank) AS best_rank, max(weeks_on_list) AS max_weeks_on_list
    FROM {{rows bestseller_stream_upsert}} GROUP BY ALL
) USING (isbn13)
