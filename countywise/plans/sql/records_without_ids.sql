SELECT * EXCLUDE (store_id) FROM county_records
