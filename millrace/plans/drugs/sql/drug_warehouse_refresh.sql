SELECT safetyreportid, drug_position, receivedate, occurcountry, reportercountry, reporterqualification, serious,
    seriousnessdeath, seriousnesslifethreatening, seriousnesshospitalization, seriousnessdisabling,
    patientonsetage AS patientage, patientsex, patientagegroup, d.medicinalproduct, d.activesubstancename,
    d.drugindication, d.drugcharacterization, d.drugcharacterizationdesc, d.product_ndc, generic_name, brand_name,
    labeler_name, dosage_form, route, marketing_category, marketing_start_date, classification,
    status AS recall_status, state AS recall_state, country AS recall_country, recall_initiation_date, termination_date
FROM (
    SELECT *, unnest(drugsinfo) AS d, generate_subscripts(drugsinfo, 1) AS drug_position
    FROM {{rows drug_reports_day_load}}
)
LEFT JOIN {{rows drug_directory_merge}} AS directory ON directory.product_ndc = d.product_ndc
LEFT JOIN {{rows drug_recall_merge}} AS recalls ON recalls.product_ndc = d.product_ndc
