SELECT labeler_name, medicinalproduct AS drug_name, patientagegroup, drugindication,
    count(DISTINCT safetyreportid) AS report_count
FROM {{rows drug_exposure_view}}
WHERE drugindication ILIKE '%off label use%' AND labeler_name IS NOT NULL AND safetyreportid IN (
    SELECT safetyreportid FROM drug_reports
    WHERE '1' IN (seriousnesshospitalization, seriousnesslifethreatening, seriousnessdisabling)
)
GROUP BY ALL
