SELECT movie_id, title, imdb_rating, box_office_value
FROM {{rows movies_load}}
WHERE movie_group = 'Now Playing' AND imdb_rating IS NOT NULL AND box_office_value > 0
