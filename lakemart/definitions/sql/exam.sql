-- uses: folded
-- The records of both layouts, numbered, with the folded cities of school and exam site.
SELECT row_number() OVER () AS record, records.*, nu_ano AS ano_prova, sg_uf_esc AS state,
    school.folded_name AS city, site.folded_name AS site_city
FROM (FROM exam_candidates UNION ALL BY NAME FROM exam_candidates_old) AS records
LEFT JOIN folded AS school ON school.name = no_municipio_esc
LEFT JOIN folded AS site ON site.name = no_municipio_prova
