SELECT message_id, topic, publish_time, payload,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN body IS NULL THEN 'bad_encoding' ELSE 'bad_json' END
        AS reason
FROM {{rows decoded_messages}}
WHERE doc IS NULL
