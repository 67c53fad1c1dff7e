SELECT fips_county, report_year, cases, population, rate,
       CASE WHEN cases = 0 THEN 0 ELSE (centre - margin) / (1 + weight) END AS lower_ci,
       CASE WHEN cases = population THEN 1 ELSE (centre + margin) / (1 + weight) END AS upper_ci,
       (lower_ci < 0.01) = (upper_ci < 0.01) AND (lower_ci < 0.05) = (upper_ci < 0.05)
           AS category_certain
FROM (
    SELECT *, pow(1.96, 2) / population AS weight, rate + weight / 2 AS centre,
           sqrt(weight * rate * (1 - rate) + weight * weight / 4) AS margin
    FROM {{county_year_totals}}
)
