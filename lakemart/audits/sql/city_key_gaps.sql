-- uses: eligible, census
WITH candidates AS (SELECT ano_prova AS year, city, state FROM eligible)
SELECT year, city, state, 'exam_only' AS side, count(*) AS row_count
FROM candidates ANTI JOIN census USING (year, city, state)
GROUP BY ALL
UNION ALL
SELECT year, city, state, 'census_only', count(*)
FROM census ANTI JOIN candidates USING (year, city, state)
WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
