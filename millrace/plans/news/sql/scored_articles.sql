SELECT *, {{word_list_score title}} AS title_score, {{word_list_score description}} AS description_score
FROM {{rows news_clean_load}}
