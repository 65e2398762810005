SELECT file_path, folder, modified_at,
    first(file_path) OVER (PARTITION BY folder, content ORDER BY modified_at, file_path) AS original_path,
    strlen(content) AS size_bytes
FROM csv_files
WHERE content <> ''
QUALIFY file_path <> original_path
