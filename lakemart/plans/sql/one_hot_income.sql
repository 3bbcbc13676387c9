-- uses: exam
SELECT nu_inscricao, ano_prova, q006,
    if(q006 IS NULL, NULL, [(category = q006)::INTEGER FOR category IN categories]) AS indicators
FROM exam, (SELECT list(DISTINCT q006 ORDER BY q006) FILTER (q006 IS NOT NULL) AS categories
    FROM exam)
