SELECT *, trim(piece) AS category
FROM {{rows businesses_load}}, unnest(string_split(categories, ',')) AS pieces(piece)
WHERE category <> ''
