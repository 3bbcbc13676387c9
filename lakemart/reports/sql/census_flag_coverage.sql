SELECT nu_ano_censo, sg_uf, flag, count(*) AS answered, count(*) FILTER (answer = '1') AS yes_count,
    count(*) FILTER (answer = '1') / count(*) AS yes_share
FROM school_census UNPIVOT (answer FOR flag IN (COLUMNS('^in_')))
WHERE tp_situacao_funcionamento = '1' AND answer IN ('0', '1')
GROUP BY ALL
