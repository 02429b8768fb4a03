SELECT source, line_no, value, reason FROM checked_lines WHERE reason IS NOT NULL
