SELECT count_id, cases_asd, pop, prevalence_asd FROM {{rated_counts}}
