WITH creators AS (SELECT DISTINCT kind, creator FROM {{rows culture_works_load}}),
pairings(own_kind, other_kind, cross_medium) AS (VALUES
    ('book', 'music', 'Author & Musician'),
    ('artwork', 'music', 'Visual Artist & Musician'),
    ('book', 'artwork', 'Author & Visual Artist')
)
SELECT DISTINCT own.creator AS name, cross_medium
FROM creators AS own
JOIN creators AS other ON lower(own.creator) = lower(other.creator)
JOIN pairings ON own.kind = own_kind AND other.kind = other_kind
