SELECT {{whole r->>'fdcId'}} AS fdc_id, r->>'description' AS description, r->>'foodCategory' AS category,
    [item.value FOR item IN nutrients IF item.name = 'Protein'][-1] AS protein,
    [item.value FOR item IN nutrients IF item.name = 'Total lipid (fat)'][-1] AS fat,
    [item.value FOR item IN nutrients IF item.name = 'Carbohydrate, by difference'][-1] AS carbs,
    [item.value FOR item IN nutrients IF item.name = 'Energy'][-1] AS calories,
    if(len(regexp_extract_all(description, '\S+')) BETWEEN 1 AND 5,
        lower(regexp_replace(description, '^\s+|\s+$', '', 'g')), NULL) AS lookup_term
FROM (
    SELECT r, [
        struct_pack(name := item->>'nutrientName', value := {{number item->>'value'}})
        FOR item IN json_extract(r, '$.foodNutrients[*]')
    ] AS nutrients
    FROM {{files foods}}, {{each doc->'foods'}} AS foods(r, n)
)
