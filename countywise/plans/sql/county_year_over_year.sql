WITH totals AS {{county_year_totals}}
SELECT t.fips_county, t.report_year, t.rate,
       max(e.rate) FILTER (e.report_year = t.report_year - 1) AS previous_rate,
       t.rate / nullif(previous_rate, 0) AS rate_ratio,
       sum(e.cases) / sum(e.population) AS three_year_rate,
       count(*)::INT AS years_pooled
FROM totals AS t
JOIN totals AS e ON e.fips_county = t.fips_county AND t.report_year - e.report_year BETWEEN 0 AND 2
GROUP BY t.fips_county, t.report_year, t.rate
