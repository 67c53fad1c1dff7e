WITH flagged AS (
    SELECT *, row_number() OVER loads = 1
              OR fips_county IS DISTINCT FROM lag(fips_county) OVER loads
              OR cases_asd IS DISTINCT FROM lag(cases_asd) OVER loads
              OR pop IS DISTINCT FROM lag(pop) OVER loads AS starts
    FROM county_records
    WHERE area_id IS NOT NULL AND report_year IS NOT NULL
    WINDOW loads AS (PARTITION BY area_id, report_year ORDER BY loaded_at, store_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER loads::INT AS version_no
    FROM flagged
    WINDOW loads AS (PARTITION BY area_id, report_year ORDER BY loaded_at, store_id)
)
SELECT area_id, report_year, version_no, fips_county, cases_asd, pop, min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER (PARTITION BY area_id, report_year ORDER BY version_no) AS valid_to,
       count(*) AS loads
FROM numbered
GROUP BY area_id, report_year, version_no, fips_county, cases_asd, pop
