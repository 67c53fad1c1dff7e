-- The objects of the accepted feed responses.
SELECT payload_id, fetched_at,
       (generate_subscripts(objects, 1) - 1)::INT AS position, unnest(objects) AS object
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS objects
    FROM feed_payloads
    WHERE status_code = 200
)
WHERE list_distinct(list_transform(objects, lambda o: coalesce(json_type(o), 'NULL'))) = ['OBJECT']
