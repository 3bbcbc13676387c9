-- uses: responses, items
SELECT ano_prova, area, co_item, count(*) AS answers, sum(is_right)::BIGINT AS correct,
    avg(is_right) AS correct_share,
    count(*) FILTER (answer = 'A') AS chose_a, count(*) FILTER (answer = 'B') AS chose_b,
    count(*) FILTER (answer = 'C') AS chose_c, count(*) FILTER (answer = 'D') AS chose_d,
    count(*) FILTER (answer = 'E') AS chose_e,
    count(*) FILTER (answer NOT IN ('A', 'B', 'C', 'D', 'E')) AS chose_other
FROM (SELECT *, position::VARCHAR AS co_posicao FROM responses)
JOIN (SELECT DISTINCT ano_prova, area, co_prova, co_posicao, co_item
    FROM items WHERE co_item IS NOT NULL)
    USING (ano_prova, area, co_prova, co_posicao)
GROUP BY ALL
