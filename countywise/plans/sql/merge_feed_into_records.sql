WITH both_sides AS (
    SELECT * EXCLUDE (store_id, loaded_at, versions), loaded_at AS updated_at, false AS is_feed
    FROM {{current_reports}}
    UNION ALL
    SELECT * EXCLUDE (payload_id, position), true FROM {{newest_feed_records}}
)
SELECT * EXCLUDE (is_feed),
       CASE WHEN NOT is_feed THEN 'kept'
            WHEN count(*) OVER (PARTITION BY area_id, report_year) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM both_sides
QUALIFY row_number() OVER (
    PARTITION BY area_id, report_year ORDER BY updated_at DESC, is_feed DESC
) = 1
