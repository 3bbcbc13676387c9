-- uses: lines
SELECT dataset, count(DISTINCT file_name) AS file_count,
    count(*) FILTER (line_no > 1 AND length > 0) AS row_count,
    sum(length + 1)::BIGINT AS size_bytes,
    if(dataset = 'itens-prova', 'mb', 'gb') AS unit,
    size_bytes / pow(1024, if(unit = 'mb', 2, 3)) AS size_in_unit
FROM lines
WHERE dataset IS NOT NULL
GROUP BY dataset
