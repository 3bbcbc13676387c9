-- uses: exam, census, numbered_items, facts
SELECT 'silver' AS layer, 'enem' AS table_name, ano_prova AS year, count(*) AS row_count
FROM exam GROUP BY ALL
UNION ALL SELECT 'silver', 'censo-escolar', year, count(*) FROM census GROUP BY ALL
UNION ALL SELECT 'silver', 'itens-prova', ano_prova, count(*) FROM numbered_items GROUP BY ALL
UNION ALL SELECT 'gold', 'enem-fact', NULL, count(*) FROM facts
UNION ALL SELECT 'gold', 'enem-dimension-participante', NULL, count(DISTINCT profile) FROM facts
UNION ALL
SELECT 'gold', 'enem-dimension-questionario-socio-economico', NULL, count(DISTINCT answers)
    FROM facts
UNION ALL SELECT 'gold', 'censo-escolar-dimension', NULL, count(DISTINCT id_cidade_ano) FROM census
