-- uses: landed
SELECT modified_at::DATE AS landing_day, coalesce(dataset, 'unrecognised') AS dataset,
    count(*) AS file_count, count(*) FILTER (size_bytes = 0) AS empty_files,
    sum(size_bytes)::BIGINT AS total_bytes
FROM landed
GROUP BY ALL
