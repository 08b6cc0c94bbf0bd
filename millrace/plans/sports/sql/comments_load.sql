SELECT comment_id, video_id, reply_to_id AS parent_id, {{instant published_at}} AS published_at,
    coalesce(like_count, 0) AS like_count, {{word_list_score comment_text}} AS sentiment_score
FROM video_comments
