SELECT line_id, file_name, trim(raw_line, {{white_space}}) AS line FROM lexicon_lines
