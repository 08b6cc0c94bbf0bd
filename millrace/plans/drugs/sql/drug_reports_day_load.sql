SELECT safetyreportid, received AS receivedate, occurcountry, primarysource.reportercountry,
    ['Physician', 'Pharmacist', 'Other Health Professional', 'Lawyer', 'Consumer or Non-Health Professional',
        'Unknown'][{{whole primarysource.qualification}}] AS reporterqualification,
    {{whole serious}} AS serious,
    {{whole seriousnessdeath}} AS seriousnessdeath,
    {{whole seriousnesslifethreatening}} AS seriousnesslifethreatening,
    {{whole seriousnesshospitalization}} AS seriousnesshospitalization,
    {{whole seriousnessdisabling}} AS seriousnessdisabling,
    {{whole seriousnesscongenitalanomali}} AS seriousnesscongenitalanomali,
    {{whole patient.patientonsetage}} AS patientonsetage,
    ['Unknown', 'Neonate', 'Infant', 'Child', 'Adolescent', 'Adult', 'Elderly'][
        {{whole patient.patientagegroup}} + 1] AS patientagegroup,
    ['Unknown', 'Male', 'Female'][{{whole patient.patientsex}} + 1] AS patientsex,
    {{number patient.patientweight}} AS patientweight,
    coalesce([struct_pack(
        reactionmeddrapt := r.reactionmeddrapt,
        reactionoutcome := {{whole r.reactionoutcome}},
        reactionoutcomedesc := ['Recovered/resolved', 'Recovering/resolving', 'Not recovered/not resolved',
            'Recovered/resolved with sequelae', 'Fatal', 'Unknown'][{{whole r.reactionoutcome}}]
    ) FOR r IN patient.reaction], []) AS reaction,
    coalesce([struct_pack(
        drugcharacterization := {{whole d.drugcharacterization}},
        drugcharacterizationdesc := ['Unknown', 'Suspect', 'Concomitant', 'Interacting'][
            {{whole d.drugcharacterization}} + 1],
        medicinalproduct := d.medicinalproduct,
        product_ndc := d.openfda.product_ndc[1],
        drugindication := d.drugindication,
        drugdosageform := d.drugdosageform,
        activesubstancename := d.activesubstance.activesubstancename
    ) FOR d IN patient.drug], []) AS drugsinfo
FROM (SELECT DISTINCT *, {{compact_date receivedate}} AS received FROM drug_reports)
WHERE received IS NOT NULL
