-- uses: exam, facts
WITH marked AS (
    SELECT record,
        count(*) FILTER (in_treineiro = '1') OVER (PARTITION BY nu_ano, nu_inscricao) = 0 AS stays
    FROM exam
),
yearly AS (
    SELECT 'enem' AS table_name, record, ano_prova, nu_nota_redacao FROM exam
    UNION ALL SELECT 'enem-fact', record, ano_prova, nu_nota_redacao FROM facts
)
SELECT table_name, ano_prova AS year, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    coalesce(sum(nu_nota_redacao) FILTER (stays), 0) AS essay_sum
FROM yearly JOIN marked USING (record)
GROUP BY ALL
UNION ALL
SELECT 'enem-dimension-participante', NULL,
    count(DISTINCT profile), count(DISTINCT profile) FILTER (stays), NULL
FROM facts JOIN marked USING (record)
UNION ALL
SELECT 'enem-dimension-questionario-socio-economico', NULL,
    count(DISTINCT answers), count(DISTINCT answers) FILTER (stays), NULL
FROM facts JOIN marked USING (record)
