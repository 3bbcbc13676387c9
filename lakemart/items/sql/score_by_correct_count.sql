-- uses: papers
SELECT ano_prova, area, acertos, count(*) AS sheets, min(score) AS min_score,
    median(score) AS median_score, max(score) AS max_score
FROM papers
WHERE presence = '1' AND acertos IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
