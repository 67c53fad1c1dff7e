WITH documents AS (
    SELECT document FROM {{message_documents}} WHERE document IS NOT NULL
), entries AS (
    SELECT field, nullif(json_type(document, '$."' || field || '"'), 'NULL') AS kind
    FROM (SELECT document, unnest(json_keys(document)) AS field FROM documents)
    WHERE field <> '_id'
)
SELECT field,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'long'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled,
       (SELECT count(*) FROM documents) - count(kind) AS missing
FROM entries
GROUP BY field
