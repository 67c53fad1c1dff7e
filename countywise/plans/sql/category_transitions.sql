WITH rated AS (SELECT * FROM {{current_reports}} WHERE map_category IN ('<1%', '1-5%', '>5%'))
SELECT later.report_year, earlier.map_category AS from_category, later.map_category AS to_category,
       count(*) AS areas,
       count(*) / sum(count(*)) OVER (PARTITION BY later.report_year, earlier.map_category) AS share
FROM rated AS earlier
JOIN rated AS later
    ON later.area_id = earlier.area_id AND later.report_year = earlier.report_year + 1
GROUP BY 1, 2, 3
