WITH counts AS (
    SELECT strftime(receivedate, '%Y-%m') AS report_month, labeler_name AS manufacturer,
        count(DISTINCT safetyreportid) AS report_count
    FROM {{rows drug_exposure_view}}
    WHERE labeler_name IS NOT NULL
    GROUP BY ALL
)
SELECT report_month,
    row_number() OVER (PARTITION BY report_month ORDER BY report_count DESC, manufacturer) AS rank_in_month,
    manufacturer, report_count
FROM counts
QUALIFY rank_in_month <= 3
