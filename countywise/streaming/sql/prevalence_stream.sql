SELECT * EXCLUDE (count_id) FROM {{rated_counts}}
