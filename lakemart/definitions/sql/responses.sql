-- uses: papers
-- One row per counted position of every answer sheet.
SELECT record, nu_inscricao, ano_prova, area, co_prova, position::INTEGER AS position,
    answers[position] AS answer, key[position] AS key,
    (answers[position] = key[position])::INTEGER AS is_right
FROM (
    SELECT *, unnest(generate_series(1, least(length(answers), length(key)))) AS position
    FROM papers
    WHERE co_prova IS NOT NULL AND answers IS NOT NULL AND key IS NOT NULL
)
WHERE answers[position] != '9'
