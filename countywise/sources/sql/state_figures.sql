-- Each state code with every combination of the populations listed under its two names.
SELECT s.*, usa_state_pop, br_state_pop
FROM {{state_names}} AS s
LEFT JOIN usa_populations AS u ON upper(u.state_name) = s.state_name
LEFT JOIN brasil_populations AS b ON upper(b.br_state) = s.br_state
