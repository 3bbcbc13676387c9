-- uses: exam
SELECT ano_prova,
    CASE WHEN no_municipio_esc IS NULL THEN 'no_school_city'
        WHEN sg_uf_esc IS NULL THEN 'no_school_state'
        WHEN tp_presenca_cn IS DISTINCT FROM '1' THEN 'not_present_cn'
        WHEN tp_presenca_ch IS DISTINCT FROM '1' THEN 'not_present_ch'
        WHEN tp_presenca_lc IS DISTINCT FROM '1' THEN 'not_present_lc'
        WHEN tp_presenca_mt IS DISTINCT FROM '1' THEN 'not_present_mt'
        ELSE 'kept' END AS outcome,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY ano_prova) AS share
FROM exam
GROUP BY 1, 2
