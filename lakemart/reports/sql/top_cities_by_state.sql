-- uses: eligible
SELECT ano_prova, state, city,
    rank() OVER (PARTITION BY ano_prova, state ORDER BY round(nota, 6) DESC)::INTEGER AS place,
    candidates, nota
FROM (
    SELECT ano_prova, state, city, count(overall) AS candidates, avg(overall) AS nota
    FROM (
        SELECT *, (nu_nota_cn + nu_nota_ch + nu_nota_lc + nu_nota_mt + nu_nota_redacao) / 5
            AS overall
        FROM eligible
    )
    GROUP BY ALL
)
WHERE candidates >= 5
QUALIFY place <= 3
