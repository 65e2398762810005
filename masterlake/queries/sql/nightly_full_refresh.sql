WITH checked AS (
    SELECT folder, v[1] AS business_key, coalesce(v[1] <> '' AND CASE folder
        WHEN 'z_date' THEN
            regexp_full_match(v[2], '\d{4}-\d\d-\d\d') AND v[2] > '0001' AND try_cast(v[2] AS DATE) IS NOT NULL
        WHEN 'z_distch' THEN v[2] <> '' AND v[3] <> ''
        WHEN 'z_material' THEN v[2] <> ''
        ELSE true END, false) AS valid
    FROM (SELECT folder, [trim(x, ' ') FOR x IN v] AS v FROM loaded_records)
)
SELECT e.folder AS table_name,
    (SELECT count(*) FROM csv_headers h WHERE h.folder = e.folder AND list_sort(names) <> list_sort(h.wanted))
        AS refused_files,
    count(valid) AS bronze_rows,
    count(DISTINCT business_key) FILTER (valid) AS silver_rows,
    count(*) FILTER (NOT valid) AS bad_rows,
    bronze_rows - silver_rows - bad_rows AS duplicate_rows
FROM expected e LEFT JOIN checked USING (folder)
GROUP BY e.folder
