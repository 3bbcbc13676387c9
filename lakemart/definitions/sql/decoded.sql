-- uses: exam, exam_fields
-- Per record, the decoded values of each block of coded fields, in file order.
SELECT record,
    list(value ORDER BY place) FILTER (place BETWEEN 3 AND 12) AS profile,
    list(value ORDER BY place) FILTER (field LIKE '%_esc' OR field = 'tp_lingua') AS school,
    list(value ORDER BY place) FILTER (field LIKE 'tp_presenca%') AS presence,
    max(value) FILTER (field = 'tp_status_redacao') AS essay_status,
    list(value ORDER BY place) FILTER (field LIKE 'q0%') AS answers
FROM (
    SELECT record, field, place,
        if(field IN (SELECT field_name FROM code_labels), label_text, code) AS value
    FROM (SELECT record, COLUMNS('^(tp_|in_|q0)')::VARCHAR FROM exam)
        UNPIVOT INCLUDE NULLS (code FOR field IN (COLUMNS(* EXCLUDE (record))))
    JOIN (FROM exam_fields WHERE layout = 'new') USING (field)
    LEFT JOIN code_labels ON field_name = field AND raw_code = code
)
GROUP BY record
