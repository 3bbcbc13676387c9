-- uses: school_resources
SELECT id_cidade_ano, sum(COLUMNS('^qt_'))::BIGINT FROM school_resources GROUP BY ALL
