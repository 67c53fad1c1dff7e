SELECT date_trunc('hour', produced_at) AS window_start,
       printf('%02d', fips_county // 1000) AS fips_state,
       count(*) AS records, sum(cases_asd)::BIGINT AS cases, sum(pop)::BIGINT AS population,
       cases / population AS rate
FROM county_counts
WHERE fips_county BETWEEN 1000 AND 99999 AND pop > 0 AND cases_asd BETWEEN 0 AND pop
GROUP BY 1, 2
