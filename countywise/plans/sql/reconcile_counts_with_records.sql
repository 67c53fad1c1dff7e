SELECT fips_county,
       CASE WHEN r.n IS NULL THEN 'counts_only' WHEN c.n IS NULL THEN 'records_only'
            ELSE 'both' END AS side,
       coalesce(c.n, 0) AS count_rows, coalesce(r.n, 0) AS record_rows,
       c.rate AS count_rate, r.rate AS record_rate, c.rate / nullif(r.rate, 0) AS rate_ratio
FROM (
    SELECT printf('%05d', fips_county) AS fips_county, count(*) AS n,
           sum(cases_asd) / sum(pop) AS rate
    FROM county_counts
    WHERE pop > 0 AND cases_asd BETWEEN 0 AND pop AND fips_county BETWEEN 1000 AND 99999
    GROUP BY 1
) AS c
FULL JOIN (
    SELECT lpad(fips_county, 5, '0') AS fips_county, count(*) AS n,
           sum(cases_asd) / sum(pop) AS rate
    FROM county_records
    WHERE pop > 0 AND cases_asd BETWEEN 0 AND pop AND regexp_full_match(fips_county, '[0-9]{4,5}')
    GROUP BY 1
) AS r USING (fips_county)
