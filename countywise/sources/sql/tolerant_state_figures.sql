-- Each state code with one numeric population per country, found by tolerant name matching.
WITH listed AS (
    SELECT 'usa' AS country, store_id, state_name AS name, usa_state_pop AS pop FROM usa_populations
    UNION ALL
    SELECT 'brasil', store_id, br_state, TRY_CAST(regexp_extract(
        regexp_replace(br_state_pop, '\[[^\]]*\]|[.\s\p{Z}]', '', 'g'), '^[0-9]{1,18}$') AS BIGINT)
    FROM brasil_populations
), figures AS (
    SELECT country, pop, upper(trim(regexp_replace(
        strip_accents(regexp_replace(name, '\[[^\]]*\]', '', 'g')), '[\s\p{Z}]+', ' ', 'g'))) AS key
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY country, key ORDER BY store_id DESC) = 1
)
SELECT s.*, u.pop AS usa_state_pop, b.pop AS br_state_pop
FROM {{state_names}} AS s
LEFT JOIN figures AS u ON u.country = 'usa' AND u.key = strip_accents(s.state_name)
LEFT JOIN figures AS b ON b.country = 'brasil' AND b.key = strip_accents(s.br_state)
