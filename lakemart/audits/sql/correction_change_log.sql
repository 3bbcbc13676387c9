WITH versions AS (
    SELECT DISTINCT 'exam' AS dataset, nu_ano AS year, nu_inscricao AS record_id, *
    FROM (FROM exam_candidates UNION ALL BY NAME FROM exam_candidates_old)
    UNION ALL BY NAME
    SELECT DISTINCT 'census' AS dataset, nu_ano_censo AS year, co_entidade AS record_id, *
    FROM school_census
),
fields AS (
    SELECT *, starts_with(field_name, 'nu_nota_') OR field_name = 'q005' AS is_number,
        if(is_number, NULL, value) AS text, if(is_number, try_cast(value AS DOUBLE), NULL) AS number
    FROM (
        SELECT landed_at, COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM versions
        QUALIFY count(*) OVER (PARTITION BY dataset, year, record_id) > 1
    ) UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (COLUMNS(* EXCLUDE (dataset, year, record_id, landed_at)))
    )
)
SELECT dataset, year, record_id, landed_at, field_name,
    lag(landed_at) OVER in_time AS previous_landed_at,
    lag(text) OVER in_time AS old_text, text AS new_text,
    lag(number) OVER in_time AS old_number, number AS new_number
FROM fields
WINDOW in_time AS (PARTITION BY dataset, year, record_id, field_name ORDER BY landed_at)
QUALIFY previous_landed_at IS NOT NULL
    AND (old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number)
