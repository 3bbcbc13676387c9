-- uses: exam
-- One row per record and area, with the number of positions where answers and key agree.
SELECT *, if(answers IS NULL OR key IS NULL, NULL, len(list_filter(
    generate_series(1, least(length(answers), length(key))), lambda p: answers[p] = key[p]
)))::INTEGER AS acertos
FROM (
    SELECT record, nu_inscricao, ano_prova,
        unnest(['CN', 'CH', 'LC', 'MT']) AS area,
        unnest([co_prova_cn, co_prova_ch, co_prova_lc, co_prova_mt]) AS co_prova,
        unnest([tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt]) AS presence,
        unnest([nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt]) AS score,
        unnest([tx_respostas_cn, tx_respostas_ch, tx_respostas_lc, tx_respostas_mt]) AS answers,
        unnest([tx_gabarito_cn, tx_gabarito_ch, tx_gabarito_lc, tx_gabarito_mt]) AS key
    FROM exam
)
