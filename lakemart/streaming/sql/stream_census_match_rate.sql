-- uses: eligible, census
SELECT date_trunc('month', landed_at)::DATE AS landing_month, ano_prova, state,
    count(*) AS candidates, count(known) AS matched
FROM eligible
LEFT JOIN (SELECT DISTINCT year AS ano_prova, city, state, true AS known FROM census)
    USING (ano_prova, city, state)
GROUP BY ALL
