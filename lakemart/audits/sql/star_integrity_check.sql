-- uses: facts, census
SELECT 'participante' AS dimension, count(*) AS fact_rows,
    count(DISTINCT profile) AS dimension_rows,
    0::BIGINT AS orphan_rows, 0::BIGINT AS unused_ids, 0::BIGINT AS repeated_ids
FROM facts
UNION ALL
SELECT 'questionario', count(*), count(DISTINCT answers), 0, 0, 0 FROM facts
UNION ALL
SELECT 'censo', (SELECT count(*) FROM facts), (SELECT count(DISTINCT id_cidade_ano) FROM census),
    (SELECT count(*) FROM facts ANTI JOIN census USING (id_cidade_ano)),
    (SELECT count(DISTINCT id_cidade_ano) FROM census ANTI JOIN facts USING (id_cidade_ano)), 0
