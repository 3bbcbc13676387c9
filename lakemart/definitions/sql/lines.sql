-- The raw lines with their file's dataset and year, decoded from Latin-1 and split into fields.
SELECT * EXCLUDE (text),
    [trim(piece, '"') FOR piece IN regexp_extract_all(text || ';', '("[^"]*"|[^;]*);', 1)] AS fields
FROM (
    SELECT file_name, line_no, octet_length(line_bytes) AS length,
        CASE WHEN contains(lower(file_name), 'enem') THEN 'enem'
             WHEN contains(lower(file_name), 'itens') THEN 'itens-prova'
             WHEN contains(lower(file_name), 'ed_basica') THEN 'censo-escolar' END AS dataset,
        nullif(regexp_extract(file_name, '\d{4}'), '') AS file_year,
        array_to_string(
            [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
        ) AS text
    FROM raw_lines
)
