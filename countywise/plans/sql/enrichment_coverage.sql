SELECT fips_state, records, s.state_name, s.br_state,
       (SELECT count(*) FROM usa_populations AS u WHERE upper(u.state_name) = s.state_name)
           AS usa_matches,
       (SELECT count(*) FROM brasil_populations AS b WHERE upper(b.br_state) = s.br_state)
           AS br_matches,
       (SELECT count(*) FROM {{enrich_counties}} AS e
        WHERE e.fips_state IS NOT DISTINCT FROM r.fips_state) AS output_rows
FROM (SELECT fips_county[:2] AS fips_state, count(*) AS records FROM county_records GROUP BY 1) AS r
LEFT JOIN {{state_names}} AS s USING (fips_state)
