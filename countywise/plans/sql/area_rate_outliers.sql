WITH centred AS (
    SELECT *, median(rate) OVER county AS median_rate, count(*) OVER county AS areas
    FROM {{usable_reports}}
    WINDOW county AS (PARTITION BY fips_county, report_year)
), spread AS (
    SELECT *, median(abs(rate - median_rate)) OVER (PARTITION BY fips_county, report_year) AS mad
    FROM centred
)
SELECT area_id, report_year, fips_county, rate, median_rate,
       0.6745 * (rate - median_rate) / mad AS score
FROM spread
WHERE areas >= 10 AND mad > 0 AND abs(score) > 3.5
