-- uses: census, census_counts
-- Per census record, its resource counters.
SELECT record, co_entidade, landed_at, census.year, city, state, id_cidade_ano,
    count(*) FILTER (raw = '1' AND field = 'in_diurno') AS qt_diurno,
    count(*) FILTER (raw = '1' AND field = 'in_noturno') AS qt_noturno,
    count(*) FILTER (raw = '1' AND field = 'in_ead') AS qt_ead,
    count(*) FILTER (raw = '1' AND field = 'in_alimentacao') AS qt_alimentacao,
    count(*) FILTER (raw = '1' AND starts_with(field, 'in_internet_')) AS qt_internet,
    coalesce(sum(number) FILTER (
        regexp_matches(field, '^qt_(equip_|comp|desktop_aluno|tablet_aluno)')), 0)
            AS qt_equipamentos,
    count(*) FILTER (raw = '1' AND is_facility) AS qt_infraestrutura
FROM census JOIN census_counts USING (record)
GROUP BY ALL
