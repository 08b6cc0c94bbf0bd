SELECT occurcountry, patientagegroup, patientsex, count(*) AS serious_event_count
FROM {{rows drug_reports_day_load}}
WHERE serious = 1 AND len(drugsinfo) > 0 AND occurcountry IS NOT NULL AND patientagegroup IS NOT NULL
GROUP BY ALL
ORDER BY serious_event_count DESC, occurcountry, patientagegroup, patientsex NULLS FIRST
LIMIT 50
