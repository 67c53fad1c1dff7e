SELECT fips_county, county_name, cases_asd, pop, prevalence_asd, prevalence_asd_ci, map_category,
       sent_at, partition_id, msg_offset
FROM {{decoded_messages}}
WHERE fips_county IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fips_county ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC
) = 1
