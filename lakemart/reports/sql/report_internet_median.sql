-- uses: eligible
SELECT ano_prova AS ano_prova_internet, if(q025 = 'A', 'Não', 'Sim') AS internet,
    (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
        + median(nu_nota_redacao)) / 5 AS nota
FROM eligible JOIN code_labels ON field_name = 'q025' AND raw_code = q025
GROUP BY 1, 2
ORDER BY 1, 2
