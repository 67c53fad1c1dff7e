-- The counts with their rate, label and category. printf rounds by the exact binary value.
SELECT count_id, fips_county, county_name, cases_asd, pop,
       CASE WHEN pop > 0 AND cases_asd >= 0 THEN printf('%.6f', cases_asd / pop)::DOUBLE END
           AS prevalence_asd,
       printf('%.1f (-)', prevalence_asd) AS prevalence_asd_ci,
       CASE WHEN prevalence_asd < 0.01 THEN '<1%' WHEN prevalence_asd < 0.05 THEN '1-5%'
            WHEN prevalence_asd >= 0.05 THEN '>5%' END AS map_category
FROM county_counts
