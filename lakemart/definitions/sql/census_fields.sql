-- The census fields with their places from 1, and whether each is a facility flag.
SELECT *, field LIKE 'in\_espaco\_%' ESCAPE '\'
    OR place BETWEEN max(place) FILTER (field = 'in_almoxarifado') OVER ()
                 AND max(place) FILTER (field = 'in_dependencias_outras') OVER () AS is_facility
FROM (
    SELECT column_name AS field, row_number() OVER () AS place
    FROM (DESCRIBE SELECT * EXCLUDE (landed_at) FROM school_census)
)
