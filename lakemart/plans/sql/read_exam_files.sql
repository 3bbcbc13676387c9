-- uses: exam_lines
SELECT file_name, file_year,
    max(text) FILTER (field = 'nu_inscricao') AS nu_inscricao,
    max(text) FILTER (field = 'nu_ano') AS nu_ano,
    max(number) FILTER (field = 'nu_nota_cn') AS nu_nota_cn,
    max(number) FILTER (field = 'nu_nota_ch') AS nu_nota_ch,
    max(number) FILTER (field = 'nu_nota_lc') AS nu_nota_lc,
    max(number) FILTER (field = 'nu_nota_mt') AS nu_nota_mt,
    max(number) FILTER (field = 'nu_nota_comp1') AS nu_nota_comp1,
    max(number) FILTER (field = 'nu_nota_comp2') AS nu_nota_comp2,
    max(number) FILTER (field = 'nu_nota_comp3') AS nu_nota_comp3,
    max(number) FILTER (field = 'nu_nota_comp4') AS nu_nota_comp4,
    max(number) FILTER (field = 'nu_nota_comp5') AS nu_nota_comp5,
    max(number) FILTER (field = 'nu_nota_redacao') AS nu_nota_redacao,
    max(try_cast(number AS INTEGER)) FILTER (field = 'q005' AND NOT contains(text, '.')) AS q005,
    list(text ORDER BY place)
        FILTER (place > 2 AND field != 'q005' AND NOT starts_with(field, 'nu_nota_'))
            AS other_fields
FROM exam_lines
GROUP BY file_name, file_year, line_no
