-- uses: eligible
WITH scores AS (
    SELECT state, city, ano_prova, count(*) AS candidates,
        (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
            + median(nu_nota_redacao)) / 5 AS nota
    FROM eligible
    GROUP BY ALL
)
SELECT now.*, before.nota AS previous_nota, now.nota / nullif(before.nota, 0) AS ratio
FROM scores AS now
LEFT JOIN scores AS before ON before.state = now.state AND before.city = now.city
    AND before.ano_prova::INTEGER = now.ano_prova::INTEGER - 1
