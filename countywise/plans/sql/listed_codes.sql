SELECT report_id, line_no, head AS code, rest AS name FROM {{code_list_lines}} WHERE rest <> ''
