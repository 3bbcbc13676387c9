-- uses: exam, census
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT co_municipio_esc AS code, city, state FROM exam
        UNION SELECT co_municipio_prova, site_city, sg_uf_prova FROM exam
        UNION SELECT co_municipio, city, state FROM census
    )
    WHERE COLUMNS(*) IS NOT NULL
),
reached (city, state, code) AS (
    SELECT city, state, code FROM links
    UNION
    SELECT reached.city, reached.state, onward.code
    FROM reached
    JOIN links AS spelling ON spelling.code = reached.code
    JOIN links AS onward ON onward.city = spelling.city AND onward.state = spelling.state
)
SELECT city, state, min(code) AS group_code, count(*) AS group_codes,
    count(*) OVER (PARTITION BY min(code)) AS group_spellings
FROM reached
GROUP BY city, state
