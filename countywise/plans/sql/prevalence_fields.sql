SELECT * EXCLUDE (fips_county, county_name) FROM {{rated_counts}}
