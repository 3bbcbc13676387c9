-- uses: lines, census_fields
SELECT file_name,
    max(text) FILTER (field = 'nu_ano_censo') AS nu_ano_censo,
    max(text) FILTER (field = 'co_entidade') AS co_entidade,
    list(text ORDER BY place) AS field_values
FROM (
    SELECT file_name, line_no, field, place, nullif(fields[source], '') AS text
    FROM lines
    JOIN (
        SELECT file_name, field, place,
            list_position([lower(name) FOR name IN fields], field) AS source
        FROM lines, census_fields
        WHERE dataset = 'censo-escolar' AND line_no = 1
    ) USING (file_name)
    WHERE line_no > 1 AND length > 0
)
GROUP BY file_name, line_no
