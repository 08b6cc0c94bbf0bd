SELECT * EXCLUDE (prediction_id, heading) FROM {{rows transit_movements}}
