SELECT fips_county[:2] AS fips_state, report_year, count(*) AS areas,
       count(*) FILTER (map_category = '<1%') AS low_areas,
       count(*) FILTER (map_category = '1-5%') AS middle_areas,
       count(*) FILTER (map_category = '>5%') AS high_areas,
       areas - low_areas - middle_areas - high_areas AS other_areas,
       high_areas / nullif(areas - other_areas, 0) AS high_share
FROM {{current_reports}}
WHERE regexp_full_match(fips_county, '[0-9]{5}')
GROUP BY 1, 2
