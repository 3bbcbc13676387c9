-- uses: exam
-- The records that enter the fact table.
SELECT * FROM exam
WHERE no_municipio_esc IS NOT NULL AND sg_uf_esc IS NOT NULL
    AND tp_presenca_cn = '1' AND tp_presenca_ch = '1'
    AND tp_presenca_lc = '1' AND tp_presenca_mt = '1'
