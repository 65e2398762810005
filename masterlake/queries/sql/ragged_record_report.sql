SELECT file_path, line_number, len(names)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields,
    line AS raw_line
FROM csv_records
WHERE len(names) <> len(fields)
