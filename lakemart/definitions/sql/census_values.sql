-- uses: census, census_fields
-- One row per census record and field, with the raw text read as a count and as a date.
SELECT record, year, field, place, is_facility, raw,
    if(starts_with(field, 'qt_'),
       try_cast(regexp_extract(raw, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER), NULL) AS number,
    if(starts_with(field, 'dt_') AND regexp_matches(raw, '^\d{2}[A-Za-z]{3}\d{4}'),
       try_strptime(left(raw, 9), '%d%b%Y')::DATE, NULL) AS day
FROM (SELECT * EXCLUDE (landed_at, city, state, id_cidade_ano) FROM census)
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (record, year))))
JOIN census_fields USING (field)
