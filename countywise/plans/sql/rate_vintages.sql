-- Every month end is worked out in full, from the rows that had been loaded by then.
WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month FROM county_records),
current_then AS (
    SELECT *, fips_county[:2] AS fips_state
    FROM county_records JOIN months ON loaded_at < load_month + INTERVAL 1 MONTH
    WHERE area_id IS NOT NULL AND report_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_month, area_id, report_year ORDER BY loaded_at DESC, store_id DESC
    ) = 1
),
usable_then AS (
    FROM current_then
    WHERE pop > 0 AND cases_asd BETWEEN 0 AND pop AND regexp_full_match(fips_county, '[0-9]{5}')
),
touched AS (
    SELECT fips_state, report_year, min(load_month) AS load_month
    FROM usable_then GROUP BY fips_state, report_year, store_id
    UNION
    SELECT fips_state, report_year, (SELECT min(load_month) FROM months WHERE load_month > last_month)
    FROM (
        SELECT fips_state, report_year, max(load_month) AS last_month
        FROM usable_then GROUP BY fips_state, report_year, store_id
    )
)
SELECT fips_state, report_year, load_month, count(store_id) AS areas,
       coalesce(sum(cases_asd), 0)::BIGINT AS cases, coalesce(sum(pop), 0)::BIGINT AS population,
       cases / nullif(population, 0) AS rate
FROM touched LEFT JOIN usable_then USING (fips_state, report_year, load_month)
WHERE load_month IS NOT NULL
GROUP BY fips_state, report_year, load_month
