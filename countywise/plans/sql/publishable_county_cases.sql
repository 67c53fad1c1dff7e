-- In a state with small counts, all counts up to the least one that is not small are withheld.
SELECT fips_county, report_year, CASE WHEN NOT withheld THEN cases END AS cases, population,
       CASE WHEN NOT withheld THEN rate END AS rate, withheld,
       least_positive >= 11 OR greatest >= 11 AS state_total_publishable
FROM (
    SELECT *,
           coalesce(min(nullif(cases, 0)) OVER state, 11) AS least_positive,
           max(cases) OVER state AS greatest,
           cases > 0 AND least_positive < 11 AND coalesce(max(cases) OVER smaller, 0) < 11 AS withheld
    FROM {{county_year_totals}}
    WINDOW state AS (PARTITION BY fips_state, report_year),
           smaller AS (
               PARTITION BY fips_state, report_year ORDER BY cases
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )
)
