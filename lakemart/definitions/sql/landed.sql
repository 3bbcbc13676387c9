-- The landed files with their name and the dataset that it points to.
SELECT *, split_part(file_path, '/', -1) AS name,
    CASE WHEN contains(lower(name), 'enem') THEN 'enem'
         WHEN contains(lower(name), 'itens') THEN 'itens-prova'
         WHEN contains(lower(name), 'ed_basica') THEN 'censo-escolar' END AS dataset
FROM landing_files
