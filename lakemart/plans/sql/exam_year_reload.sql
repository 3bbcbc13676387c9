-- uses: exam, lines, exam_lines
WITH delivered AS (
    SELECT file_year AS ano_prova,
        max(text) FILTER (field = 'nu_inscricao') AS nu_inscricao,
        max(text) FILTER (field = 'nu_ano') AS nu_ano,
        max(number) FILTER (field = 'nu_nota_ch') AS nu_nota_ch
    FROM exam_lines
    GROUP BY file_name, file_year, line_no
),
file_years AS (SELECT file_year FROM lines WHERE dataset = 'enem' AND file_year IS NOT NULL),
years AS (
    SELECT ano_prova, CASE
        WHEN ano_prova NOT IN (FROM file_years) THEN 'kept'
        WHEN ano_prova IN (SELECT ano_prova FROM delivered WHERE nu_ano IS DISTINCT FROM ano_prova)
            THEN 'refused'
        ELSE 'replaced' END AS status
    FROM (SELECT ano_prova FROM exam UNION FROM file_years)
),
stored AS (
    SELECT ano_prova, nu_inscricao, nu_nota_ch, 1 AS one
    FROM exam JOIN years USING (ano_prova) WHERE status != 'replaced'
    UNION ALL
    SELECT ano_prova, nu_inscricao, nu_nota_ch, 1
    FROM delivered JOIN years USING (ano_prova) WHERE status = 'replaced'
)
SELECT ano_prova, status, count(one) AS row_count, count(DISTINCT nu_inscricao) AS registrations,
    coalesce(sum(nu_nota_ch), 0) AS nota_ch_sum
FROM years LEFT JOIN stored USING (ano_prova)
GROUP BY ALL
