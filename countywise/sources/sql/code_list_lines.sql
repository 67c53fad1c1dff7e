-- Every line of every code list, with its tokens and the section that it stands in.
WITH split AS (
    SELECT *, regexp_extract_all(
        text,
        '[^\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]*(\r\n|[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}])|.+'
    ) AS lines
    FROM code_reports
), numbered AS (
    SELECT report_id, fetched_at, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]+', '') AS line
    FROM split
), marked AS (
    SELECT *, regexp_extract_all(line, '[^\t\x1f\p{Z}]+') AS tokens,
           contains(line, 'state-level    place') AS opens,
           contains(line, 'county-level      place') AS closes
    FROM numbered
)
SELECT *, tokens[1] AS head, coalesce(array_to_string(tokens[2:], ' '), '') AS rest,
       CASE WHEN bool_or(closes AND NOT opens) OVER earlier THEN 'county'
            WHEN bool_or(opens) OVER earlier AND NOT opens AND NOT closes THEN 'state'
       END AS section
FROM marked
WINDOW earlier AS (
    PARTITION BY report_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
