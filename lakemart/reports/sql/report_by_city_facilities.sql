-- uses: eligible, school_resources
SELECT ano_prova, band, count(DISTINCT (city, state)) AS cities, count(*) AS candidates,
    (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
        + median(nu_nota_redacao)) / 5 AS nota
FROM eligible
LEFT JOIN (
    SELECT year AS ano_prova, city, state, (floor(avg(qt_infraestrutura) / 5) * 5)::INTEGER AS band
    FROM school_resources
    GROUP BY ALL
) USING (ano_prova, city, state)
GROUP BY ALL
