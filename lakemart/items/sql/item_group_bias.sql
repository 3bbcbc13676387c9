-- uses: exam, responses, items
WITH shown AS (
    SELECT record, ano_prova, area, co_item, is_right,
        sum(is_right) OVER (PARTITION BY record, area) AS level
    FROM (SELECT *, position::VARCHAR AS co_posicao FROM responses WHERE key != 'X')
    JOIN (SELECT DISTINCT ano_prova, area, co_prova, co_posicao, co_item FROM items)
        USING (ano_prova, area, co_prova, co_posicao)
    WHERE co_item IS NOT NULL
),
levels AS (
    SELECT shown.ano_prova, area, co_item, level, count(*) AS n,
        count(*) FILTER (tp_sexo = 'M' AND is_right = 1) AS a,
        count(*) FILTER (tp_sexo = 'M' AND is_right = 0) AS b,
        count(*) FILTER (tp_sexo = 'F' AND is_right = 1) AS c,
        count(*) FILTER (tp_sexo = 'F' AND is_right = 0) AS d
    FROM shown JOIN exam USING (record)
    WHERE tp_sexo IN ('F', 'M')
    GROUP BY ALL
)
SELECT ano_prova, area, co_item, sum(c + d)::BIGINT AS responses_f, sum(a + b)::BIGINT AS responses_m,
    sum(a * d / n) FILTER (n > 1) / nullif(sum(b * c / n) FILTER (n > 1), 0) AS odds_ratio,
    round(sum((a * d - b * c) / n) FILTER (n > 1) / nullif(sqrt(
        sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) FILTER (n > 1)), 0), 9)
        AS z_score
FROM levels
GROUP BY ALL
