SELECT count_id, prevalence_asd, prevalence_asd_ci FROM {{rated_counts}}
