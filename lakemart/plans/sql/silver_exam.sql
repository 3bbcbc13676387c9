-- uses: exam, decoded, graded
SELECT nu_inscricao, ano_prova, profile AS participante, [city, state] || school AS escola,
    {no_municipio_prova: site_city, sg_uf_prova: sg_uf_prova} AS local_aplicacao_prova,
    {tp_presenca_cn: presence[1], tp_presenca_ch: presence[2],
     tp_presenca_lc: presence[3], tp_presenca_mt: presence[4]} AS presenca_prova,
    struct_pack(nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt) AS nota_prova,
    struct_pack(acertos_cn, acertos_ch, acertos_lc, acertos_mt) AS acertos,
    essay_status AS tp_status_redacao,
    [nu_nota_comp1, nu_nota_comp2, nu_nota_comp3, nu_nota_comp4, nu_nota_comp5, nu_nota_redacao]
        AS redacao,
    answers AS questionario_socio_economico
FROM exam JOIN decoded USING (record) JOIN graded USING (record)
