SELECT * FROM (
    SELECT store_id, prevalence_asd, map_category,
           printf('%.6f', cases_asd / pop)::DOUBLE AS expected_rate,
           CASE WHEN expected_rate < 0.01 THEN '<1%' WHEN expected_rate < 0.05 THEN '1-5%'
                ELSE '>5%' END AS expected_category,
           prevalence_asd IS NULL OR isnan(prevalence_asd)
               OR abs(prevalence_asd - expected_rate) > 1e-7 AS rate_wrong,
           map_category IS DISTINCT FROM expected_category AS category_wrong
    FROM county_records
    WHERE pop > 0 AND cases_asd >= 0
)
WHERE rate_wrong OR category_wrong
