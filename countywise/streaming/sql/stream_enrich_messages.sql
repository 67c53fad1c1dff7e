SELECT partition_id, msg_offset, fips_county, cases_asd, pop, fips_state,
       state_name, usa_state_pop, br_state, br_state_pop
FROM (
    SELECT *, CASE WHEN fips_county BETWEEN 0 AND 99999
                   THEN printf('%02d', fips_county // 1000) END AS fips_state
    FROM {{decoded_messages}}
    WHERE NOT is_corrupt
)
LEFT JOIN {{state_figures}} USING (fips_state)
