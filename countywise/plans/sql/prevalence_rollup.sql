SELECT CASE grouping(fips_state, fips_county) WHEN 0 THEN 'county' WHEN 1 THEN 'state'
            ELSE 'nation' END AS level,
       coalesce(fips_county, fips_state, 'all') AS place,
       coalesce(report_year::VARCHAR, 'all') AS period,
       count(DISTINCT area_id) AS areas,
       sum(cases_asd)::BIGINT AS cases, sum(pop)::BIGINT AS population,
       sum(cases_asd) / sum(pop) AS rate
FROM {{usable_reports}}
GROUP BY ROLLUP (fips_state, fips_county), ROLLUP (report_year)
HAVING count(*) > 0
