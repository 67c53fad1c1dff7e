WITH objects AS {{feed_objects}}, fields AS (
    SELECT DISTINCT unnest(json_keys(object)) AS field FROM objects
), cells AS (
    SELECT fetched_at, object, unnest((SELECT list(field) FROM fields)) AS field FROM objects
)
SELECT date_trunc('month', fetched_at)::DATE AS fetch_month, field, count(*) AS objects,
       count(*) FILTER (kind = 'VARCHAR') AS as_string,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS as_number,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS as_other,
       count(*) FILTER (kind IS NULL OR kind = 'NULL') AS missing
FROM (SELECT *, json_type(object, '$."' || field || '"') AS kind FROM cells)
GROUP BY 1, 2
