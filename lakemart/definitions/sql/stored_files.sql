-- uses: lines
-- The delivered files that have a place of their own in bronze.
SELECT * FROM (
    SELECT file_name, dataset,
        'bronze/' || dataset || '/' || lower(regexp_replace(file_name, '[[:space:]]+', '_', 'g'))
            AS target_path,
        count(*) AS line_count, sum(length + 1)::BIGINT AS size_bytes
    FROM lines
    WHERE dataset IS NOT NULL
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY target_path) = 1
