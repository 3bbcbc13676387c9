-- uses: facts
SELECT ano_prova, printf('q%03d', number) AS question, answers[number] AS answer,
    count(*) AS candidates,
    (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
        + median(nu_nota_redacao)) / 5 AS nota
FROM facts, generate_series(1, 27) AS numbers (number)
WHERE answers[number] IS NOT NULL
GROUP BY ALL
