SELECT * FROM merged_lines
