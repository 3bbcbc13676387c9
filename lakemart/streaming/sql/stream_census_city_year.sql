-- uses: school_resources
SELECT year AS ano_censo, city, state, count(*) AS schools, sum(COLUMNS('^qt_'))::BIGINT
FROM (
    SELECT * EXCLUDE (qt_equipamentos) FROM school_resources
    QUALIFY row_number() OVER (PARTITION BY year, co_entidade ORDER BY landed_at DESC) = 1
)
GROUP BY ALL
