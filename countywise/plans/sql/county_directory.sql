SELECT head AS fips_county, last(rest ORDER BY fetched_at, report_id, line_no) AS county_name,
       count(DISTINCT report_id) AS reports,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{code_list_lines}}
WHERE section = 'county' AND len(tokens) >= 2
  AND regexp_full_match(head, '[0-9]{5}') AND head NOT LIKE '%000'
GROUP BY head
