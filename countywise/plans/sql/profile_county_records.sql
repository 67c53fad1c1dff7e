WITH cells AS (
    SELECT * FROM (
        -- Adding zero turns -0.0 into 0.0, which would otherwise print differently.
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (prevalence_asd + 0.0 AS prevalence_asd) FROM county_records)
    )
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, sum(n)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       count(text) AS distinct_values,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_value_rows,
       max(length(text)) FILTER (
           column_name IN ('fips_county', 'county_name', 'prevalence_asd_ci', 'map_category')
       )::INT AS max_length
FROM (SELECT column_name, text, count(*) AS n FROM cells GROUP BY 1, 2)
GROUP BY column_name
