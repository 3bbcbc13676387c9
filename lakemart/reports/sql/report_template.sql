-- uses: facts
SELECT ano_prova, profile[8] AS tipo_escola, answers[2] AS serie_mae_estudou,
    (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
        + median(nu_nota_redacao)) / 5 AS nota
FROM facts
GROUP BY 1, 2, 3
ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
