-- uses: responses, items
WITH usable AS (
    SELECT * FROM (
        SELECT DISTINCT ano_prova, area, co_prova, co_posicao,
            nu_param_a AS a, nu_param_b AS b, nu_param_c AS c
        FROM items
        WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY ano_prova, area, co_prova, co_posicao) = 1
        AND c >= 0 AND c < 1
),
curves AS (
    SELECT *, step / 5 AS t, c + (1 - c) / (1 + exp(-a * (t - b))) AS chance,
        (1 - c) / (1 + exp(a * (t - b))) AS miss
    FROM usable, generate_series(-20, 20) AS grid (step)
),
weighed AS (
    SELECT record, nu_inscricao, ano_prova, area, t, count(*)::INTEGER AS items_used,
        exp(-t * t / 2) * product(if(is_right = 1, chance, miss)) AS weight
    FROM (SELECT *, position::VARCHAR AS co_posicao FROM responses)
    JOIN curves USING (ano_prova, area, co_prova, co_posicao)
    GROUP BY record, nu_inscricao, ano_prova, area, t
)
SELECT nu_inscricao, ano_prova, area, items_used,
    500 + 100 * sum(t * weight) / sum(weight) AS ability
FROM weighed
GROUP BY record, nu_inscricao, ano_prova, area, items_used
