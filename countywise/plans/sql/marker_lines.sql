SELECT report_id, line_no, line, opens, closes FROM {{code_list_lines}} WHERE opens OR closes
