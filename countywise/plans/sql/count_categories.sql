SELECT count_id, prevalence_asd, map_category FROM {{rated_counts}}
