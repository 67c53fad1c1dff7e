WITH checked AS (
    SELECT *, CASE WHEN
        list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
                     json_type(document, ['$.fips_county', '$.cases_asd', '$.pop']))
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                         json_type(document, ['$.prevalence_asd']))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(
            document, ['$.county_name', '$.prevalence_asd_ci', '$.map_category']))
        THEN document END AS record
    FROM {{message_documents}}
)
SELECT partition_id, msg_offset, sent_at,
       (record ->> 'fips_county')::BIGINT AS fips_county,
       record ->> 'county_name' AS county_name,
       (record ->> 'cases_asd')::BIGINT AS cases_asd,
       (record ->> 'pop')::BIGINT AS pop,
       (record ->> 'prevalence_asd')::DOUBLE AS prevalence_asd,
       record ->> 'prevalence_asd_ci' AS prevalence_asd_ci,
       record ->> 'map_category' AS map_category,
       record IS NULL AS is_corrupt
FROM checked
