-- The current reports with a well-formed code and possible counts.
SELECT *, fips_county[:2] AS fips_state, cases_asd / pop AS rate
FROM {{current_reports}}
WHERE pop > 0 AND cases_asd BETWEEN 0 AND pop AND regexp_full_match(fips_county, '[0-9]{5}')
