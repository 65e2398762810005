WITH lists AS (
    SELECT file_path, try_cast(regexp_replace(content, '^\x{FEFF}', '') AS JSON) AS list
    FROM landing_files WHERE folder = 'z_material' AND lower(file_path) LIKE '%.json'
)
SELECT file_path AS source_file, o ->> 'material_id' AS material_id, o ->> 'material_desc' AS material_desc,
    try_cast(o ->> 'standard_price' AS DOUBLE) AS standard_price, try_cast(o ->> 'pack_size' AS BIGINT) AS pack_size,
    try_cast(o ->> 'blocked' AS BOOLEAN) AS blocked
FROM (
    SELECT file_path, unnest(json_extract(list, '$[*]')) AS o
    FROM lists WHERE json_type(list) = 'ARRAY' AND list_distinct(json_type(list, '$[*]')) = ['OBJECT']
)
