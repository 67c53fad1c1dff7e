SELECT fips_state, fips_county, report_year, count(*) AS areas,
       sum(cases_asd)::BIGINT AS cases, sum(pop)::BIGINT AS population, cases / population AS rate
FROM {{usable_reports}}
GROUP BY fips_state, fips_county, report_year
