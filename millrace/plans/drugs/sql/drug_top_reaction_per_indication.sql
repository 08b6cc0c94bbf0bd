SELECT d.drugindication AS drug_use_category, r.reactionmeddrapt AS reported_reaction,
    count(DISTINCT safetyreportid) AS report_count
FROM {{rows drug_reports_day_load}}, unnest(drugsinfo) AS drugs(d), unnest(reaction) AS reactions(r)
WHERE drug_use_category <> 'Product used for unknown indication' AND reported_reaction IS NOT NULL
GROUP BY drug_use_category, reported_reaction
QUALIFY row_number() OVER (PARTITION BY drug_use_category ORDER BY report_count DESC, reported_reaction) = 1
