-- uses: numbered_items
SELECT ano_prova, co_prova, co_item,
    struct_pack(co_posicao, tx_gabarito, nu_param_a, nu_param_b, nu_param_c) AS info_item
FROM numbered_items
