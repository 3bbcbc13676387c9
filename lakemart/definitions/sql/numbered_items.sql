-- uses: items
-- The items numbered within their booklets, one row per number.
SELECT * FROM (
    SELECT * REPLACE (dense_rank() OVER (
        PARTITION BY ano_prova, sg_area, co_prova ORDER BY co_item NULLS FIRST)::VARCHAR AS co_item)
    FROM items
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ano_prova, co_prova, co_item
    ORDER BY co_posicao NULLS FIRST, tx_gabarito NULLS FIRST,
        nu_param_a NULLS FIRST, nu_param_b NULLS FIRST, nu_param_c NULLS FIRST)
