SELECT folder,
    lower(regexp_replace(regexp_replace(folder, '\W', '_', 'g'), '_+', '_', 'g')) AS table_name,
    bool_or(wanted IS NOT NULL) AS configured,
    count(*) FILTER (is_csv) AS csv_files, count(*) FILTER (NOT is_csv) AS other_files,
    coalesce(sum(strlen(content)) FILTER (is_csv), 0)::BIGINT AS csv_bytes,
    max(modified_at) FILTER (is_csv) AS newest_csv_at
FROM (SELECT *, lower(file_path) LIKE '%.csv' AS is_csv FROM landing_files) FULL JOIN expected USING (folder)
GROUP BY folder
