SELECT safetyreportid, drug_position, receivedate, occurcountry, serious, seriousnessdeath, patientsex,
    patientagegroup, medicinalproduct, drugindication, drugcharacterizationdesc, product_ndc, brand_name,
    labeler_name, classification, recall_initiation_date, termination_date
FROM {{rows drug_warehouse_refresh}}
