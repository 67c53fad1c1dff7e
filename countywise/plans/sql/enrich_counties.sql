SELECT br_state, state_name, r.* EXCLUDE (store_id), fips_county[:2] AS fips_state,
       usa_state_pop, br_state_pop
FROM county_records AS r
LEFT JOIN {{state_figures}} AS s ON s.fips_state = r.fips_county[:2]
