SELECT agency, feed, CAST(polled_at AS DATE) AS poll_date, count(*) FILTER (accepted) AS accepted_polls,
    count(*) FILTER (NOT accepted) AS rejected_polls, CAST(coalesce(sum(stored), 0) AS BIGINT) AS records
FROM {{rows judged_polls}}
LEFT JOIN (SELECT poll_id, count(*) AS stored FROM {{rows poll_records}} GROUP BY ALL) USING (poll_id)
GROUP BY ALL
