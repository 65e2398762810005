SELECT file_path, n[1] AS commas, n[2] AS semicolons, n[3] AS pipes, n[4] AS tabs,
    [',', ';', '|', chr(9)][list_position(n, list_max(n))] AS sample_delimiter,
    delimiter AS header_delimiter, sample_delimiter = delimiter AS agree
FROM (
    SELECT file_path, regexp_extract_all(hex(content)[:8192], '..') AS bytes,
        [len([b FOR b IN bytes IF b = code])::INTEGER FOR code IN ['2C', '3B', '7C', '09']] AS n
    FROM csv_files
) JOIN csv_delimiters USING (file_path)
