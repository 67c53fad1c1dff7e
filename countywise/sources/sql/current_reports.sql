-- The last loaded row of every area and year.
SELECT *, count(*) OVER (PARTITION BY area_id, report_year) AS versions
FROM county_records
WHERE area_id IS NOT NULL AND report_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area_id, report_year ORDER BY loaded_at DESC, store_id DESC
) = 1
