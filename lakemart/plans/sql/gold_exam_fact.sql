-- uses: facts, graded
SELECT id_cidade_ano, id_participante, id_questionario_socio_economico, ano_prova,
    nu_nota_cn AS nota_cn, nu_nota_ch AS nota_ch, nu_nota_lc AS nota_lc, nu_nota_mt AS nota_mt,
    acertos_cn, acertos_ch, acertos_lc, acertos_mt, nu_nota_redacao AS nota_redacao
FROM facts JOIN graded USING (record)
