SELECT *, doc IS NOT NULL AND coalesce(doc->>'$.ctatt.errCd', '0') = '0'
    AND feed IN ('predictions', 'routes', 'rail_predictions', 'train_arrivals', 'train_positions') AS accepted
FROM (SELECT DISTINCT poll_id, agency, feed, polled_at, {{json body}} AS doc FROM transit_polls)
