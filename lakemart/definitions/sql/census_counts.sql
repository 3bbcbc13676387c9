-- uses: census_values
-- The same, with the marker 88888 replaced in the fields that use it.
SELECT * REPLACE (
    CASE WHEN number = 88888 AND field != 'qt_prof_assist_social' AND regexp_full_match(field,
        'qt_(equip_(dvd|som|tv|lousa_digital|multimidia)'
            || '|(desktop|comp_portatil|tablet)_aluno|prof_.*)')
    THEN max(number) FILTER (number != 88888) OVER (PARTITION BY year, field) + 1
    ELSE number END AS number
)
FROM census_values
