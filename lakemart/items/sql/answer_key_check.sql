-- uses: papers, items
WITH sheets AS (FROM papers WHERE co_prova IS NOT NULL AND key IS NOT NULL),
wrong AS (
    SELECT record, area
    FROM (SELECT *, unnest(generate_series(1, length(key))) AS position FROM sheets) AS sheet
    JOIN items USING (ano_prova, area, co_prova)
    WHERE co_posicao = position::VARCHAR AND tx_gabarito IS NOT NULL
    GROUP BY record, area, position
    HAVING NOT bool_or(tx_gabarito = key[position])
)
SELECT ano_prova, area, co_prova, coalesce(known, false) AS known, count(*) AS sheets,
    count(positions) AS wrong_sheets, coalesce(sum(positions), 0)::BIGINT AS wrong_positions
FROM sheets
LEFT JOIN (SELECT record, area, count(*) AS positions FROM wrong GROUP BY ALL) USING (record, area)
LEFT JOIN (SELECT DISTINCT ano_prova, area, co_prova, true AS known FROM items)
    USING (ano_prova, area, co_prova)
GROUP BY ALL
