SELECT *, fips_county[:2] AS fips_state FROM {{records_without_ids}}
