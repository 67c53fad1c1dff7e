SELECT r.state_name, r.* EXCLUDE (state_name), usa_state_pop
FROM {{records_with_state_name}} AS r
LEFT JOIN usa_populations AS u ON upper(u.state_name) = r.state_name
