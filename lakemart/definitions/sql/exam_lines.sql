-- uses: lines, exam_fields
-- One row per record of the raw exam files and field of the newer layout.
SELECT file_name, file_year, line_no, wanted.field, wanted.place,
    nullif(fields[stored.place], '') AS text,
    if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(text AS DOUBLE), NULL) AS number
FROM lines
JOIN exam_fields AS stored ON stored.layout = if(file_year < '2017', 'old', 'new')
JOIN exam_fields AS wanted ON wanted.layout = 'new' AND wanted.field = stored.field
WHERE dataset = 'enem' AND file_year IS NOT NULL AND line_no > 1 AND length > 0
