-- The item rows with the year of their file.
SELECT *, regexp_extract(file_name, '\d{4}') AS ano_prova, sg_area AS area FROM exam_items
