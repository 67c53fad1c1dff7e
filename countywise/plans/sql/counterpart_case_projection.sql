SELECT *, rate * usa_state_pop AS usa_expected_cases, rate * br_state_pop AS br_expected_cases
FROM (
    SELECT state_name, report_year, br_state, sum(cases_asd) / sum(pop) AS rate,
           usa_state_pop, br_state_pop
    FROM {{usable_reports}} JOIN {{tolerant_state_figures}} USING (fips_state)
    WHERE br_state IS NOT NULL
    GROUP BY state_name, report_year, br_state, usa_state_pop, br_state_pop
)
