SELECT requested_code, r.*
FROM (
    SELECT DISTINCT fips_county AS requested_code FROM county_counts
    WHERE fips_county BETWEEN 0 AND 99999
)
JOIN county_records AS r ON r.fips_county = printf('%05d', requested_code) AND report_year = 2023
QUALIFY row_number() OVER (PARTITION BY requested_code ORDER BY store_id) = 1
