-- uses: lines, exam_fields, census_fields
WITH files AS (
    SELECT file_name, fields,
        if(dataset = 'enem', if(file_year < '2017', 'old', 'new'), dataset) AS layout
    FROM lines
    WHERE line_no = 1 AND dataset IS NOT NULL AND file_year IS NOT NULL
),
layouts AS (
    FROM exam_fields
    UNION ALL SELECT 'censo-escolar', field, NULL FROM census_fields
    UNION ALL SELECT 'itens-prova', column_name, row_number() OVER ()
    FROM (DESCRIBE SELECT * EXCLUDE (file_name) FROM exam_items)
),
expected AS (
    SELECT file_name, field AS field_name, place, 1 AS listed FROM files JOIN layouts USING (layout)
),
found AS (
    SELECT file_name, lower(name) AS field_name, min(place) AS first_place
    FROM (SELECT file_name, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
        FROM files)
    GROUP BY ALL
)
SELECT file_name, field_name,
    CASE WHEN first_place IS NULL THEN 'missing' WHEN listed IS NULL THEN 'unexpected'
        WHEN first_place != place THEN 'moved' END AS finding
FROM expected FULL JOIN found USING (file_name, field_name)
WHERE finding IS NOT NULL
