SELECT * FROM (
    SELECT store_id, unnest([
        CASE WHEN area_id IS NULL OR report_year IS NULL THEN 'missing_key' END,
        CASE WHEN NOT has_code THEN 'bad_code' END,
        CASE WHEN has_code AND NOT has_state THEN 'unknown_state' END,
        CASE WHEN pop IS NULL OR pop <= 0 THEN 'bad_pop' END,
        CASE WHEN cases_asd IS NULL THEN 'missing_cases' END,
        CASE WHEN cases_asd < 0 OR cases_asd > pop THEN 'bad_cases' END,
        CASE WHEN store_id > first_id THEN 'repeated' END
    ]) AS rule
    FROM (
        SELECT *, coalesce(regexp_full_match(fips_county, '[0-9]{5}'), false) AS has_code,
               fips_county[:2] IN (SELECT fips_code FROM state_codes) AS has_state,
               min(store_id) OVER (
                   PARTITION BY area_id, report_year, fips_county, county_name, cases_asd, pop,
                                prevalence_asd, prevalence_asd_ci, map_category, loaded_at
               ) AS first_id
        FROM county_records
    )
)
WHERE rule IS NOT NULL
