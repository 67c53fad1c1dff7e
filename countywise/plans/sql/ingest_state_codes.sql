SELECT report_id, line_no, head AS fips_code, rest AS state_name
FROM {{code_list_lines}}
WHERE section = 'state' AND len(tokens) >= 2
