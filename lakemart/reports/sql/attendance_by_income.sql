-- uses: exam
SELECT ano_prova, sg_uf_prova AS state, label_text AS renda_familiar, count(*) AS registered,
    count(*) FILTER (outcome = 'unclear') AS unclear,
    count(*) FILTER (outcome = 'expelled') AS expelled,
    count(*) FILTER (outcome = 'present') AS present,
    count(*) FILTER (outcome = 'absent') AS absent,
    count(*) FILTER (outcome = 'partly_present') AS partly_present,
    count(*) FILTER (outcome = 'absent') / count(*) AS absence_rate
FROM (
    SELECT ano_prova, sg_uf_prova, q006,
        concat_ws(',', tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt) AS codes,
        CASE WHEN NOT regexp_full_match(codes, '[012],[012],[012],[012]') THEN 'unclear'
            WHEN contains(codes, '2') THEN 'expelled' WHEN codes = '1,1,1,1' THEN 'present'
            WHEN codes = '0,0,0,0' THEN 'absent' ELSE 'partly_present' END AS outcome
    FROM exam
)
LEFT JOIN code_labels ON field_name = 'q006' AND raw_code = q006
GROUP BY 1, 2, 3
