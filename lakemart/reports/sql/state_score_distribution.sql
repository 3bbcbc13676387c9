-- uses: eligible
SELECT ano_prova, state, subject, count(*) AS scores, avg(score) AS mean_score,
    quantile_cont(score, 0.1) AS p10, quantile_cont(score, 0.25) AS p25,
    quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75,
    quantile_cont(score, 0.9) AS p90
FROM (
    SELECT ano_prova, state, unnest(['cn', 'ch', 'lc', 'mt', 'redacao']) AS subject,
        unnest([nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao]) AS score
    FROM eligible
)
WHERE score IS NOT NULL
GROUP BY ALL
