-- uses: eligible, census, census_values
SELECT year, field AS flag, count(*) AS cities,
    if(count(DISTINCT share) > 1 AND count(DISTINCT score) > 1, round(corr(share, score), 9), NULL)
        AS correlation
FROM (
    SELECT census.year, city, state, field, count(*) FILTER (raw = '1') / count(*) AS share
    FROM census JOIN census_values USING (record)
    WHERE is_facility
    GROUP BY ALL
)
JOIN (
    SELECT ano_prova AS year, city, state, avg(nu_nota_mt) AS score
    FROM eligible
    WHERE nu_nota_mt IS NOT NULL
    GROUP BY ALL
) USING (year, city, state)
GROUP BY ALL
