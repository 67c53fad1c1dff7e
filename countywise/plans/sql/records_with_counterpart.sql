SELECT fips_state, r.* EXCLUDE (fips_state), state_name, br_state
FROM {{records_with_state_code}} AS r
LEFT JOIN {{state_names}} USING (fips_state)
