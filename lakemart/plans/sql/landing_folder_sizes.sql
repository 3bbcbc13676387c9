SELECT array_to_string(split(file_path, '/')[:-2], '/') AS folder, count(*) AS file_count,
    sum(size_bytes)::BIGINT AS size_b, size_b / 1024 AS size_kb,
    size_b / pow(1024, 2) AS size_mb, size_b / pow(1024, 3) AS size_gb
FROM landing_files
GROUP BY folder
