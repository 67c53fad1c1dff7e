SELECT count_id, fips_county::TEXT AS fips_county FROM county_counts
