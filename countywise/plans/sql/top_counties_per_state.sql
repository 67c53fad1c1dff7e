SELECT fips_state, report_year,
       row_number() OVER (
           PARTITION BY fips_state, report_year ORDER BY rate DESC, fips_county
       )::INT AS rank_no,
       fips_county, cases, population, rate
FROM {{county_year_totals}}
WHERE population >= 1000
QUALIFY rank_no <= 5
