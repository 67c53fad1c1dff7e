WITH names AS (
    SELECT head AS fips_code, fetched_at, report_id, upper(arg_max(rest, line_no)) AS state_name
    FROM {{code_list_lines}}
    WHERE section = 'state' AND len(tokens) >= 2 AND regexp_full_match(head, '[0-9]{2}')
    GROUP BY 1, 2, 3
), flagged AS (
    SELECT *, state_name IS DISTINCT FROM lag(state_name) OVER fetches AS starts
    FROM names
    WINDOW fetches AS (PARTITION BY fips_code ORDER BY fetched_at, report_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER fetches::INT AS version_no
    FROM flagged
    WINDOW fetches AS (PARTITION BY fips_code ORDER BY fetched_at, report_id)
)
SELECT fips_code, version_no, state_name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY fips_code ORDER BY version_no) AS valid_to,
       count(*) AS reports
FROM numbered
GROUP BY fips_code, version_no, state_name
