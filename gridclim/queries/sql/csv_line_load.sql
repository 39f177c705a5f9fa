SELECT * FROM ${accounted_lines}
