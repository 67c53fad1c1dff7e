SELECT * FROM county_records
