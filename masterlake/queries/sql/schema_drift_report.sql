SELECT file_path, folder,
    list_sort([n FOR n IN wanted IF NOT list_contains(names, n)]) AS missing_columns,
    list_sort(list_distinct([n FOR n IN names IF NOT list_contains(wanted, n)])) AS extra_columns,
    list_sort(list_distinct([n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1])) AS repeated_columns,
    (SELECT count(*) FROM csv_records r WHERE r.file_path = h.file_path) AS record_count
FROM csv_headers h
WHERE list_sort(names) <> list_sort(wanted)
