SELECT report_id, line_no, len(tokens)::INT AS tokens, head, rest FROM {{code_list_lines}}
