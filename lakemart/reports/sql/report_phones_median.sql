-- uses: eligible
SELECT ano_prova AS ano_prova_celular,
    CASE q022 WHEN 'A' THEN '0' WHEN 'B' THEN '1' WHEN 'C' THEN '2' WHEN 'D' THEN '3' ELSE '4' END
        AS celular,
    (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
        + median(nu_nota_redacao)) / 5 AS nota
FROM eligible JOIN code_labels ON field_name = 'q022' AND raw_code = q022
GROUP BY 1, 2
ORDER BY 1, 2
