SELECT * FROM {{feed_records}}
WHERE area_id IS NOT NULL AND report_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area_id, report_year ORDER BY fetched_at DESC, payload_id DESC, position DESC
) = 1
