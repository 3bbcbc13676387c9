-- uses: exam
SELECT *,
    rank() OVER (PARTITION BY ano_prova ORDER BY total DESC) AS national_rank,
    rank() OVER (PARTITION BY ano_prova, state ORDER BY total DESC) AS state_rank,
    (rank() OVER (PARTITION BY ano_prova ORDER BY total) - 1)
        / count(*) OVER (PARTITION BY ano_prova) AS share_below
FROM (
    SELECT nu_inscricao, ano_prova, sg_uf_prova AS state,
        round(nu_nota_cn + nu_nota_ch + nu_nota_lc + nu_nota_mt + nu_nota_redacao, 1) AS total
    FROM exam
)
WHERE total IS NOT NULL
