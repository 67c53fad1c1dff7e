(SELECT 100 AS row_limit, * FROM county_records WHERE map_category = '>5%'
 ORDER BY store_id LIMIT 100)
UNION ALL
SELECT 0, * FROM county_records WHERE map_category = '>5%'
