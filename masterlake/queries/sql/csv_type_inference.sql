WITH cells AS (
    SELECT file_path, folder, column_number, names[column_number] AS column_name,
        nullif(trim(fields[column_number], ' '), '') AS v
    FROM (
        SELECT h.file_path, h.folder, h.names, r.fields, generate_subscripts(h.names, 1) AS column_number
        FROM csv_headers h LEFT JOIN csv_records r USING (file_path)
    )
),
fits AS (
    SELECT *, regexp_full_match(v, '[+-]?\d+') AS whole,
        regexp_full_match(v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND v > '0001'
            AND try_cast(v AS TIMESTAMP) IS NOT NULL AS moment
    FROM cells
),
per_type AS (
    SELECT file_path, folder, column_number, column_name, type_rank, bool_and(v IS NULL OR fit) AS fit, count(v) AS n
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS type_rank, unnest([
            whole AND try_cast(v AS INTEGER) IS NOT NULL, whole AND try_cast(v AS BIGINT) IS NOT NULL,
            regexp_matches(v, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'),
            moment AND length(v) = 10, moment, lower(v) IN ('true', 'false')]) AS fit
        FROM fits
    )
    GROUP BY ALL
),
widened AS (
    SELECT *, ['int', 'bigint', 'double', 'date', 'timestamp', 'boolean'][type_rank] AS type_name,
        bool_and(fit) OVER same_name AND sum(n) OVER same_name > 0 AS fits_folder
    FROM per_type WINDOW same_name AS (PARTITION BY folder, column_name, type_rank)
)
SELECT file_path, column_number::INTEGER AS column_number, column_name,
    coalesce(arg_min(type_name, type_rank) FILTER (fit AND n > 0), 'string') AS file_type,
    coalesce(arg_min(type_name, type_rank) FILTER (fits_folder), 'string') AS folder_type
FROM widened
GROUP BY ALL
