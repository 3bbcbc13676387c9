-- uses: exam
SELECT ano_prova, subject,
    CASE WHEN score < 400 THEN 'very low' WHEN score < 500 THEN 'low' WHEN score < 600 THEN 'middle'
        WHEN score < 700 THEN 'high' WHEN score < 1001 THEN 'very high' END AS band,
    count(*) AS candidates
FROM (
    SELECT ano_prova, unnest(['cn', 'ch', 'lc', 'mt', 'redacao']) AS subject,
        unnest([nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao]) AS score
    FROM exam
)
GROUP BY ALL
