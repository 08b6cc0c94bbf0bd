SELECT * EXCLUDE (item) FROM {{rows book_volumes}}
