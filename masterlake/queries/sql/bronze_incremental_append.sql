SELECT file_path AS source_file, if(modified_at < TIMESTAMP '2024-03-01', 'run_1', 'run_2') AS run_id,
    count(*) AS row_count, count(*) FILTER (trim(v[1], ' ') <> '') AS rows_with_id
FROM loaded_records JOIN landing_files USING (file_path, folder)
WHERE folder = 'z_material'
GROUP BY ALL
