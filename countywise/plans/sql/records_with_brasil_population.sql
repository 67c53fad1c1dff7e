SELECT r.br_state, r.* EXCLUDE (br_state), br_state_pop
FROM {{records_with_counterpart}} AS r
LEFT JOIN brasil_populations AS b ON upper(b.br_state) = r.br_state
