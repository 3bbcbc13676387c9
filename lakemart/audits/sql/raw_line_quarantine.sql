-- uses: faulty_lines
SELECT file_name, line_no, reason, field_count, expected_count FROM faulty_lines
