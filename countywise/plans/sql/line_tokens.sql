SELECT report_id, line_no,
       (generate_subscripts(tokens, 1) - 1)::INT AS token_idx, unnest(tokens) AS token
FROM {{code_list_lines}}
