-- uses: eligible
SELECT ano_prova AS ano_prova_computador,
    CASE q024 WHEN 'A' THEN '0' WHEN 'B' THEN '1' WHEN 'C' THEN '2' WHEN 'D' THEN '3' ELSE '4' END
        AS computador,
    (avg(nu_nota_cn) + avg(nu_nota_ch) + avg(nu_nota_lc) + avg(nu_nota_mt)
        + avg(nu_nota_redacao)) / 5 AS nota
FROM eligible JOIN code_labels ON field_name = 'q024' AND raw_code = q024
GROUP BY 1, 2
ORDER BY 1, 2
