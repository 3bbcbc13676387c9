-- uses: exam, facts
WITH marked AS (SELECT *, ano_prova < (SELECT max(ano_prova) FROM exam) AS earlier FROM facts),
counts (table_name, rows_before, rows_after) AS (
    SELECT 'enem-fact', count(*) FILTER (earlier), count(*) FROM marked
    UNION ALL
    SELECT 'enem-dimension-participante',
        count(DISTINCT profile) FILTER (earlier), count(DISTINCT profile)
    FROM marked
    UNION ALL
    SELECT 'enem-dimension-questionario-socio-economico',
        count(DISTINCT answers) FILTER (earlier), count(DISTINCT answers)
    FROM marked
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after FROM counts
