SELECT count_id, (fips_county::TEXT)[:2] AS fips_state,
       printf('%05d', fips_county)[:2] AS padded_state
FROM county_counts
