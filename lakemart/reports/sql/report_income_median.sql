-- uses: eligible
SELECT ano_prova AS ano_prova_salario,
    CASE q006 WHEN 'A' THEN '(A) Nenhuma renda' WHEN 'B' THEN '(B) Até 1000'
        WHEN 'C' THEN '(C) Entre 1000 e 1500' WHEN 'D' THEN '(D) Entre 1500 e 2000'
        WHEN 'E' THEN '(E) Entre 2000 e 2500' ELSE '(F) Acima 2500' END AS salario,
    (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
        + median(nu_nota_redacao)) / 5 AS nota
FROM eligible JOIN code_labels ON field_name = 'q006' AND raw_code = q006
GROUP BY 1, 2
ORDER BY 1, 2
