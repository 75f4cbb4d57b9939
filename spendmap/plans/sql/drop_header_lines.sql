SELECT line_no, line FROM raw_lines WHERE source = 'networks' AND line <> header
