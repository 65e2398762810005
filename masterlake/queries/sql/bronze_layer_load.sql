WITH totals AS (
    SELECT file_path, count(*) AS n, sum(list_count(v)) AS filled, sum(list_sum([length(x) FOR x IN v])) AS chars
    FROM loaded_records GROUP BY file_path
)
SELECT file_path AS source_file, d.folder AS table_name,
    CASE WHEN names IS NULL THEN 'EMPTY' WHEN list_sort(names) = list_sort(wanted) THEN 'LOADED' ELSE 'REFUSED' END
        AS status,
    delimiter, coalesce(n, 0) AS row_count, coalesce(filled, 0)::BIGINT AS filled_fields,
    coalesce(chars, 0)::BIGINT AS total_chars
FROM csv_delimiters d LEFT JOIN csv_headers USING (file_path) LEFT JOIN totals USING (file_path)
WHERE d.folder IN (SELECT folder FROM expected)
