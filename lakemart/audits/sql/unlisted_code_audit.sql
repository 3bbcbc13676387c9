-- uses: exam, census_values
SELECT *, count(*) AS row_count
FROM (
    SELECT 'exam' AS dataset, ano_prova AS year, field_name, raw_code
    FROM (SELECT COLUMNS(*)::VARCHAR FROM exam)
        UNPIVOT (raw_code FOR field_name IN (COLUMNS(* EXCLUDE (ano_prova))))
    UNION ALL
    SELECT 'census', year, field, raw FROM census_values WHERE raw IS NOT NULL
)
ANTI JOIN code_labels USING (field_name, raw_code)
WHERE field_name IN (SELECT field_name FROM code_labels)
GROUP BY ALL
