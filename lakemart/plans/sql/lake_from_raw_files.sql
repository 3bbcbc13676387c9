-- uses: lines, exam_lines, faulty_lines, stored_files
WITH sound AS (
    SELECT * FROM lines
    SEMI JOIN stored_files USING (file_name)
    ANTI JOIN faulty_lines USING (file_name, line_no)
    WHERE file_year IS NOT NULL AND line_no > 1 AND length > 0
), records AS (
    SELECT file_year, map(list(field), list(text)) AS r
    FROM exam_lines SEMI JOIN sound USING (file_name, line_no)
    GROUP BY file_name, file_year, line_no
), facts AS (
    SELECT file_year, list_sum([
        len([p FOR p IN generate_series(1, length(r['tx_respostas_' || area]))
             IF r['tx_respostas_' || area][p] = r['tx_gabarito_' || area][p]])
        FOR area IN ['cn', 'ch', 'lc', 'mt']
    ]) AS correct
    FROM records
    WHERE r['no_municipio_esc'] IS NOT NULL AND r['sg_uf_esc'] IS NOT NULL
        AND r['tp_presenca_cn'] = '1' AND r['tp_presenca_ch'] = '1'
        AND r['tp_presenca_lc'] = '1' AND r['tp_presenca_mt'] = '1'
), item_numbers AS (
    SELECT DISTINCT file_year, fields[12] AS co_prova,
        dense_rank() OVER (PARTITION BY file_year, fields[2], fields[12] ORDER BY fields[3])
    FROM sound
    WHERE dataset = 'itens-prova'
)
SELECT file_year AS year,
    count(*) FILTER (kind = 'enem') AS exam_rows,
    count(*) FILTER (kind = 'censo-escolar') AS census_rows,
    count(*) FILTER (kind = 'item') AS item_rows,
    count(*) FILTER (kind = 'fact') AS fact_rows,
    coalesce(sum(correct), 0)::BIGINT AS fact_correct
FROM (
    SELECT file_year, dataset AS kind FROM sound
    UNION ALL BY NAME SELECT file_year, 'item' AS kind FROM item_numbers
    UNION ALL BY NAME SELECT file_year, 'fact' AS kind, correct FROM facts
)
GROUP BY file_year
