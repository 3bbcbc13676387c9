-- uses: lines
SELECT file_name, file_year AS ano_prova, texts[1] AS co_posicao, texts[2] AS sg_area,
    texts[3] AS co_item, texts[4] AS tx_gabarito, texts[5] AS co_habilidade,
    texts[6] AS in_item_aban, texts[7] AS tx_motivo_aban,
    numbers[8] AS nu_param_a, numbers[9] AS nu_param_b, numbers[10] AS nu_param_c,
    texts[11] AS tx_cor, texts[12] AS co_prova, texts[13] AS tp_lingua,
    texts[14] AS in_item_adaptado
FROM (
    SELECT *, [nullif(text, '') FOR text IN fields] AS texts,
        [if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(text AS DOUBLE), NULL)
         FOR text IN fields] AS numbers
    FROM lines
    WHERE dataset = 'itens-prova' AND file_year IS NOT NULL AND line_no > 1 AND length > 0
)
