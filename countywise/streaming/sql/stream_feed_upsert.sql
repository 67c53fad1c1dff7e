SELECT area_id, report_year, fips_county, cases_asd, pop, payload_id, state_name
FROM {{newest_feed_records}} LEFT JOIN {{state_names}} ON fips_state = fips_county[:2]
