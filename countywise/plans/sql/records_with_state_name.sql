SELECT * EXCLUDE (br_state) FROM {{records_with_counterpart}}
