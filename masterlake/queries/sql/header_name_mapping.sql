SELECT folder, raw_name, standard_name, count(DISTINCT file_path) AS file_count,
    count(DISTINCT file_path) FILTER (uses > 1) AS collision_files
FROM (
    SELECT *, count(*) OVER (PARTITION BY file_path, standard_name) AS uses
    FROM (SELECT file_path, folder, unnest(raw_names) AS raw_name, unnest(names) AS standard_name FROM csv_headers)
)
GROUP BY ALL
