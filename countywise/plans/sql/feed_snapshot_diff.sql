SELECT report_year,
       count(*) FILTER (outcome = 'added') AS added,
       count(*) FILTER (outcome = 'removed') AS removed,
       count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged
FROM (
    SELECT report_year,
           CASE WHEN store_id IS NULL THEN 'added'
                WHEN payload_id IS NULL THEN 'removed'
                WHEN s.fips_county IS DISTINCT FROM f.fips_county
                  OR s.cases_asd IS DISTINCT FROM f.cases_asd
                  OR s.pop IS DISTINCT FROM f.pop THEN 'changed'
                ELSE 'unchanged' END AS outcome
    FROM {{current_reports}} AS s
    FULL JOIN {{newest_feed_records}} AS f USING (area_id, report_year)
)
GROUP BY report_year
