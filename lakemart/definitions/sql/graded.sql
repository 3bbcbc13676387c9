-- uses: papers
-- Per record, the correct answers in each area.
SELECT record,
    max(acertos) FILTER (area = 'CN') AS acertos_cn,
    max(acertos) FILTER (area = 'CH') AS acertos_ch,
    max(acertos) FILTER (area = 'LC') AS acertos_lc, max(acertos) FILTER (area = 'MT') AS acertos_mt
FROM papers
GROUP BY record
