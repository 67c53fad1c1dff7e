SELECT 'high_2022' AS filter_name, * FROM county_records
WHERE report_year = 2022 AND map_category = '>5%'
UNION ALL
SELECT 'no_code', * FROM county_records WHERE fips_county IS NULL
UNION ALL
SELECT 'all', * FROM county_records
