-- uses: census_counts, folded
SELECT year AS ano_censo, v[4:16] AS endereco_escola, v[17:43] AS dados_escola,
    v[44:45] AS telefone_escola, v[46:56] AS local_funcionamento, v[57:63] AS abastecimento_agua,
    v[64:69] AS abastecimento_energia, v[70:74] AS esgoto_sanitario, v[75:86] AS lixo,
    v[87:136] AS infraestrutura, v[137:145] AS recursos_acessibilidade, v[146:187] AS equipamentos,
    v[188:193] AS internet, v[194:224] AS profissionais, v[225:225] AS alimentacao,
    v[226:231] AS forma_organizacao, v[232:246] AS material, v[247:251] AS educao_indigena,
    v[252:269] AS ensino, v[270:275] AS reserva_vagas, v[276:281] AS orgaos_colegiados,
    v[282:288] AS pegadogia, v[289:291] AS turno, v[292:331]::INTEGER[] AS matricula,
    v[332:347]::INTEGER[] AS docentes, v[348:363]::INTEGER[] AS turmas
FROM (
    SELECT year, list(CASE
        WHEN starts_with(field, 'qt_') THEN number::VARCHAR
        WHEN starts_with(field, 'dt_') THEN day::VARCHAR
        WHEN starts_with(field, 'nu_cnpj_') THEN nullif(raw, repeat('9', 14))
        WHEN field IN ('no_uf', 'no_municipio', 'no_mesorregiao', 'no_microrregiao', 'no_entidade',
                       'ds_endereco', 'ds_complemento', 'no_bairro') THEN folded_name
        WHEN field IN (SELECT field_name FROM code_labels) THEN label_text
        ELSE raw END ORDER BY place) AS v
    FROM census_counts
    LEFT JOIN code_labels ON field_name = field AND raw_code = raw
    LEFT JOIN folded ON name = raw
    GROUP BY record, year
)
