SELECT report_id, line_no, line FROM {{code_list_lines}}
