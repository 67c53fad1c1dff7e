WITH codes AS (SELECT fips_county, count(*) AS records FROM county_records GROUP BY 1)
SELECT short.fips_county, short.records, '0' || short.fips_county AS padded_code,
       coalesce(padded.records, 0) AS padded_records,
       wrong.state_name AS state_unpadded, meant.state_name AS state_padded
FROM codes AS short
LEFT JOIN codes AS padded ON padded.fips_county = '0' || short.fips_county
LEFT JOIN {{state_names}} AS wrong ON wrong.fips_state = short.fips_county[:2]
LEFT JOIN {{state_names}} AS meant ON meant.fips_state = '0' || short.fips_county[:1]
WHERE regexp_full_match(short.fips_county, '[0-9]{4}')
