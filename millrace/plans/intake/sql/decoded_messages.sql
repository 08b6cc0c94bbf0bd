SELECT *, {{json body}} AS doc
FROM (SELECT DISTINCT *, TRY(decode(from_base64(payload))) AS body FROM topic_messages)
