-- uses: lines
-- The lines with too few or too many fields, or with another year than their file.
SELECT file_name, line_no,
    CASE WHEN len(fields) < expected_count THEN 'too_few_fields'
        WHEN len(fields) > expected_count THEN 'too_many_fields'
        WHEN fields[year_place] != file_year THEN 'wrong_year' END AS reason,
    len(fields)::INTEGER AS field_count, expected_count
FROM lines
JOIN (
    SELECT file_name,
        CASE dataset WHEN 'enem' THEN if(file_year < '2017', 105, 78) WHEN 'itens-prova' THEN 14
            ELSE len(fields) END::INTEGER AS expected_count,
        CASE dataset WHEN 'enem' THEN 2 WHEN 'censo-escolar'
            THEN list_position([upper(name) FOR name IN fields], 'NU_ANO_CENSO') END AS year_place
    FROM lines
    WHERE line_no = 1 AND dataset IS NOT NULL AND file_year IS NOT NULL
) USING (file_name)
WHERE line_no > 1 AND length > 0 AND reason IS NOT NULL
