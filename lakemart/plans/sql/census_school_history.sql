-- uses: census, folded
WITH listed AS (
    SELECT co_entidade, year::INTEGER AS year,
        {no_entidade: folded_name, dependencia: owner.label_text, situacao: status.label_text}
            AS held
    FROM census
    LEFT JOIN folded ON name = no_entidade
    LEFT JOIN code_labels AS owner
        ON owner.field_name = 'tp_dependencia' AND owner.raw_code = tp_dependencia
    LEFT JOIN code_labels AS status
        ON status.field_name = 'tp_situacao_funcionamento'
        AND status.raw_code = tp_situacao_funcionamento
    QUALIFY row_number() OVER (PARTITION BY co_entidade, year ORDER BY landed_at DESC) = 1
),
marked AS (
    SELECT *, lag(year) OVER school IS DISTINCT FROM year - 1
        OR lag(held) OVER school IS DISTINCT FROM held AS opens_run
    FROM listed
    WINDOW school AS (PARTITION BY co_entidade ORDER BY year)
),
runs AS (
    SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY co_entidade ORDER BY year) AS run
    FROM marked
)
SELECT co_entidade, min(year) AS first_year, max(year) AS last_year, unnest(held),
    max(year) = (SELECT max(year) FROM listed) AS is_current
FROM runs
GROUP BY co_entidade, held, run
