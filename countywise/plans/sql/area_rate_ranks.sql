SELECT area_id, report_year, rate,
       rank() OVER (PARTITION BY report_year ORDER BY rate DESC) AS national_rank,
       sum(pop) OVER (PARTITION BY report_year ORDER BY rate)
           / sum(pop) OVER (PARTITION BY report_year) AS population_share
FROM {{usable_reports}}
