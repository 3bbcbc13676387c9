-- uses: stored_files
SELECT file_name, dataset, target_path, line_count, size_bytes FROM stored_files
