SELECT CASE WHEN state_name IS NOT NULL AND regexp_full_match(fips_state, '[0-9]{2}')
            THEN fips_state ELSE 'unknown' END AS folder,
       count(*) AS documents,
       coalesce(sum(cases_asd), 0)::BIGINT AS cases,
       count(usa_state_pop) AS with_usa_pop,
       count(br_state_pop) AS with_br_pop,
       coalesce(sum(length(county_name)), 0)::BIGINT AS name_chars
FROM {{enrich_counties}}
GROUP BY 1
