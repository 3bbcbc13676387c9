-- uses: facts, school_resources
SELECT id_cidade_ano, ano_prova, nu_nota_mt AS nota_mt, nu_nota_redacao AS nota_redacao,
    qt_diurno, qt_noturno, qt_ead, qt_alimentacao, qt_internet, qt_infraestrutura
FROM facts
LEFT JOIN (SELECT id_cidade_ano, sum(COLUMNS('^qt_'))::BIGINT FROM school_resources GROUP BY ALL)
    USING (id_cidade_ano)
