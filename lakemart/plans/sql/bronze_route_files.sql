-- uses: landed
SELECT file_path, dataset,
    'bronze/' || dataset || '/' || lower(regexp_replace(name, '[[:space:]]+', '_', 'g'))
        AS target_path,
    dataset IS NOT NULL AS accepted, size_bytes
FROM landed
WHERE ends_with(lower(name), '.csv')
