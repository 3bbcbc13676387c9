-- uses: facts
SELECT ano_prova, grouping(sexo, cor_raca, tipo_escola)::INTEGER AS level,
    sexo, cor_raca, tipo_escola, count(*) AS candidates,
    (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
        + median(nu_nota_redacao)) / 5 AS nota
FROM (SELECT *, profile[2] AS sexo, profile[4] AS cor_raca, profile[8] AS tipo_escola FROM facts)
GROUP BY ano_prova, CUBE (sexo, cor_raca, tipo_escola)
