-- uses: exam, decoded, graded
SELECT DISTINCT ano_prova, nu_inscricao, landed_at, city AS no_municipio_esc, sg_uf_esc,
    answers[6] AS renda_familiar, acertos_cn, acertos_ch, acertos_lc, acertos_mt,
    nu_nota_redacao AS nota_redacao
FROM exam JOIN decoded USING (record) JOIN graded USING (record)
