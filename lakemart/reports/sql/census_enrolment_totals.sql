-- uses: census, census_values
SELECT ano_censo, sg_uf, dependencia, max(school_rows) AS school_rows,
    list(total ORDER BY place) FILTER (starts_with(field, 'qt_mat_')) AS matricula,
    list(total ORDER BY place) FILTER (starts_with(field, 'qt_doc_')) AS docentes,
    list(total ORDER BY place) FILTER (starts_with(field, 'qt_tur_')) AS turmas,
    max(total) FILTER (field = 'qt_mat_bas') / nullif(max(total) FILTER (field = 'qt_doc_bas'), 0)
        AS pupils_per_teacher
FROM (
    SELECT nu_ano_censo AS ano_censo, sg_uf, label_text AS dependencia, field, place,
        count(*) AS school_rows, coalesce(sum(number), 0)::BIGINT AS total
    FROM census JOIN census_values USING (record)
    LEFT JOIN code_labels ON field_name = 'tp_dependencia' AND raw_code = tp_dependencia
    GROUP BY ALL
)
GROUP BY ALL
