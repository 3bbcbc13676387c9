SELECT nu_ano, field_name, count(*) AS row_count, count(value) AS filled_count,
    count(DISTINCT if(value = '-0.0' AND starts_with(field_name, 'nu_nota_'), '0.0', value))
        AS distinct_count
FROM (
    SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR
    FROM (FROM exam_candidates UNION ALL BY NAME FROM exam_candidates_old)
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (nu_ano))))
GROUP BY ALL
