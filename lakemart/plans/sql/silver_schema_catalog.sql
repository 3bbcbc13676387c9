-- uses: exam_fields, census_fields
WITH census_groups AS (
    SELECT unnest(['endereco_escola', 'dados_escola', 'telefone_escola', 'local_funcionamento',
        'abastecimento_agua', 'abastecimento_energia', 'esgoto_sanitario', 'lixo', 'infraestrutura',
        'recursos_acessibilidade', 'equipamentos', 'internet', 'profissionais', 'alimentacao',
        'forma_organizacao', 'material', 'educao_indigena', 'ensino', 'reserva_vagas',
        'orgaos_colegiados', 'pegadogia', 'turno', 'matricula', 'docentes', 'turmas']) AS name,
        unnest([4, 17, 44, 46, 57, 64, 70, 75, 87, 137, 146, 188, 194, 225, 226, 232, 247, 252, 270,
                276, 282, 289, 292, 332, 348]) AS place
),
entries (tabela, coluna_1, coluna_2) AS (
    SELECT 'Enem', unnest(['nu_inscricao', 'ano_prova']), ''
    UNION ALL
    SELECT 'Enem', CASE
        WHEN place <= 12 THEN 'participante'
        WHEN ends_with(field, '_esc') OR field = 'tp_lingua' THEN 'escola'
        WHEN ends_with(field, '_prova') THEN 'local_aplicacao_prova'
        WHEN starts_with(field, 'tp_presenca') THEN 'presenca_prova'
        WHEN regexp_matches(field, 'redacao|comp\d') THEN 'redacao'
        WHEN starts_with(field, 'nu_nota') THEN 'nota_prova'
        ELSE 'questionario_socio_economico' END, field
    FROM exam_fields
    WHERE layout = 'new' AND place > 2 AND NOT regexp_matches(field, '^(co|tx)_')
    UNION ALL
    SELECT 'Enem', 'acertos', unnest(['acertos_cn', 'acertos_ch', 'acertos_lc', 'acertos_mt'])
    UNION ALL SELECT 'Censo Escolar', 'ano_censo', ''
    UNION ALL SELECT 'Censo Escolar', name, field
        FROM census_fields ASOF JOIN census_groups USING (place)
    UNION ALL SELECT 'Itens Prova', unnest(['ano_prova', 'co_prova', 'co_item']), ''
    UNION ALL
    SELECT 'Itens Prova', 'info_item',
        unnest(['co_posicao', 'tx_gabarito', 'nu_param_a', 'nu_param_b', 'nu_param_c'])
)
SELECT *, CASE WHEN regexp_matches(coluna_2, '^(qt_|acertos_|q005)') THEN 'integer'
    WHEN regexp_matches(coluna_2, '^nu_(nota|param)_') THEN 'double'
    WHEN starts_with(coluna_2, 'dt_') THEN 'date' ELSE 'string' END AS tipo
FROM entries
