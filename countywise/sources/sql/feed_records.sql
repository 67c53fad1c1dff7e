SELECT payload_id, position,
       TRY_CAST(regexp_extract(object ->> 'area_id', '^-?[0-9]+$') AS BIGINT) AS area_id,
       TRY_CAST(regexp_extract(object ->> 'report_year', '^-?[0-9]+$') AS INT) AS report_year,
       object ->> 'fips_county' AS fips_county,
       object ->> 'county_name' AS county_name,
       TRY_CAST(regexp_extract(object ->> 'cases_asd', '^-?[0-9]+$') AS BIGINT) AS cases_asd,
       TRY_CAST(regexp_extract(object ->> 'pop', '^-?[0-9]+$') AS BIGINT) AS pop,
       TRY_CAST(regexp_extract(
           object ->> 'prevalence_asd', '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$'
       ) AS DOUBLE) AS prevalence_asd,
       object ->> 'prevalence_asd_ci' AS prevalence_asd_ci,
       object ->> 'map_category' AS map_category,
       fetched_at
FROM {{feed_objects}}
