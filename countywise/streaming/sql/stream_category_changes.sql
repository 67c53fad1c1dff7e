SELECT *, lag(event_day) OVER county AS previous_day,
       lag(map_category) OVER county AS previous_category
FROM (
    SELECT fips_county, produced_at::DATE AS event_day,
           printf('%.6f', sum(cases_asd) / sum(pop))::DOUBLE AS prevalence,
           CASE WHEN prevalence < 0.01 THEN '<1%' WHEN prevalence < 0.05 THEN '1-5%' ELSE '>5%' END
               AS map_category
    FROM county_counts
    WHERE fips_county IS NOT NULL AND pop > 0 AND cases_asd BETWEEN 0 AND pop
    GROUP BY 1, 2
)
WINDOW county AS (PARTITION BY fips_county ORDER BY event_day)
QUALIFY map_category <> previous_category
