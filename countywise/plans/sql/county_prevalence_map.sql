SELECT fips_county, report_year, state_name, areas, cases, population,
       printf('%.6f', rate)::DOUBLE AS prevalence,
       CASE WHEN prevalence < 0.01 THEN '<1%' WHEN prevalence < 0.05 THEN '1-5%' ELSE '>5%' END
           AS map_category
FROM {{county_year_totals}} LEFT JOIN {{state_names}} USING (fips_state)
