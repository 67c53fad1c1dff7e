SELECT store_id, code AS fips_county, state_name, usa_state_pop, br_state, br_state_pop
FROM (
    SELECT store_id, regexp_replace(trim(fips_county, ' '), '\.0$', '') AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{4,5}') THEN lpad(digits, 5, '0') END AS code
    FROM county_records
)
LEFT JOIN {{tolerant_state_figures}} ON fips_state = code[:2]
