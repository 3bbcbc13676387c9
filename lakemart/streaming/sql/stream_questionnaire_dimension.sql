-- uses: facts
SELECT id_questionario_socio_economico, min(landed_at) AS first_landed_at, count(*) AS candidates
FROM facts
GROUP BY ALL
