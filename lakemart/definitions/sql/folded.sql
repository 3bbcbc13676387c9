-- Every name and free text that gets folded, with its folded form.
SELECT name, upper(strip_accents(
    replace(replace(replace(replace(
        translate(name, chr(160) || '¨ª¯²³´µ¸¹º', '  a 23 μ 1o'),
        'ß', 'ss'), '¼', '1⁄4'), '½', '1⁄2'), '¾', '3⁄4')
)) AS folded_name
FROM (
    SELECT unnest([no_municipio_esc, no_municipio_prova]) AS name FROM exam_candidates
    UNION SELECT unnest([no_municipio_esc, no_municipio_prova]) FROM exam_candidates_old
    UNION SELECT unnest([no_uf, no_municipio, no_mesorregiao, no_microrregiao, no_entidade,
                         ds_endereco, ds_complemento, no_bairro]) FROM school_census
)
