-- The fields of both exam layouts, with their places from 1.
SELECT 'new' AS layout, column_name AS field, row_number() OVER () AS place
FROM (DESCRIBE SELECT * EXCLUDE (landed_at) FROM exam_candidates)
UNION ALL
SELECT 'old', column_name, row_number() OVER ()
FROM (DESCRIBE SELECT * EXCLUDE (landed_at) FROM exam_candidates_old)
