-- Views that the statements in this folder share. DuckDB evaluates only those that a statement uses.
WITH

-- The landing zone.
expected (folder, wanted) AS (VALUES
    ('z_date', ['ID_DATE', 'DATE', 'YEAR', 'MONTH', 'DAY', 'FISCAL_PERIOD']),
    ('z_distch', ['DISTRIBUTION_CHANNEL_CD', 'DISTRIBUTION_CHANNEL_DESC', 'DISTRIBUTION_CHANNEL_TYPE']),
    ('z_material', ['MATERIAL_ID', 'MATERIAL_TYPE', 'MATERIAL_DESC', 'PLANT_CD', 'BASE_UNIT',
        'PRODUCT_GROUP_HIERARCHY', 'PROFIT_CENTER_CD', 'DISTRIBUTION_CHANNEL_CD', 'BARCODE', 'SUCCESSOR_ID',
        'STANDARD_PRICE', 'NET_WEIGHT', 'CREATED_ON', 'CHANGED_AT', 'DELETION_FLAG']),
    ('z_prfcent', ['PROFIT_CENTER_CD', 'PROFIT_CENTER_DESC', 'COMPANY_CD', 'PARENT_CENTER_CD', 'VALID_FROM',
        'VALID_TO']),
    ('z_prodgrp', ['PRODUCT_GROUP_HIERARCHY', 'PRODUCT_GROUP_DESC', 'PARENT_HIERARCHY', 'DIVISION_CD'])
),
csv_files AS (SELECT * FROM landing_files WHERE lower(file_path) LIKE '%.csv'),
csv_lines AS (
    SELECT file_path, line_number, line, line_number = min(line_number) OVER (PARTITION BY file_path) AS is_header
    FROM (
        SELECT file_path, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
        FROM (
            SELECT file_path, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
            FROM csv_files
        )
    )
    WHERE regexp_matches(line, '[^ \t]')
),
csv_delimiters AS (
    SELECT file_path, folder, [',', ';', '|', chr(9)][list_position(counts, list_max(counts))] AS delimiter
    FROM (
        SELECT f.file_path, f.folder, regexp_extract_all(hex(coalesce(l.line, ''))[:8192], '..') AS bytes,
            [len([b FOR b IN bytes IF b = code]) FOR code IN ['2C', '3B', '7C', '09']] AS counts
        FROM csv_files f LEFT JOIN csv_lines l ON f.file_path = l.file_path AND l.is_header
    )
),
csv_fields AS (
    SELECT *, [
        nullif(if(regexp_full_match(raw, '".*"'), replace(raw[2:-2], '\"', '"'), raw), '')
        FOR raw IN regexp_extract_all(line || delimiter, replace('("(?:\\"|[^"])*"|[^#]*)[#]', '#', delimiter), 1)
    ] AS fields
    FROM csv_lines JOIN csv_delimiters USING (file_path)
),
csv_headers AS (
    SELECT file_path, folder, wanted, [coalesce(f, '') FOR f IN fields] AS raw_names,
        [trim(regexp_replace(upper(replace(coalesce(f, ''), 'ß', 'ss')), '[^A-Z0-9]+', '_', 'g'), '_')
            FOR f IN fields] AS names
    FROM csv_fields LEFT JOIN expected USING (folder)
    WHERE is_header
),
csv_records AS (
    SELECT r.*, names, wanted FROM csv_fields r JOIN csv_headers USING (file_path) WHERE NOT is_header
),
-- The records of the files that fit, with their values in table order as v.
loaded_records AS (
    SELECT file_path, folder, delimiter, [fields[list_position(names, name)] FOR name IN wanted] AS v
    FROM csv_records WHERE list_sort(names) = list_sort(wanted)
),

-- The bronze tables, trimmed, with each row's validity and the values that can be read as dates or times.
date_texts AS (
    SELECT *, coalesce(id_date <> '' AND calendar_date IS NOT NULL, false) AS valid
    FROM (
        SELECT *, if(regexp_full_match(date_, '\d{4}-\d\d-\d\d') AND date_ > '0001', try_cast(date_ AS DATE), NULL)
            AS calendar_date
        FROM (SELECT trim(COLUMNS('^[^_].*'), ' ') AS '\0', COLUMNS('^_') FROM z_date)
    )
),
dates AS (
    SELECT * EXCLUDE (calendar_date) REPLACE (
        calendar_date AS date_,
        try_cast(regexp_extract(year_, '^[+-]?\d+$') AS INTEGER) AS year_,
        try_cast(regexp_extract(month_, '^[+-]?\d+$') AS INTEGER) AS month_,
        try_cast(regexp_extract(day_, '^[+-]?\d+$') AS INTEGER) AS day_)
    FROM date_texts
),
channels AS (
    SELECT *, coalesce(
        distribution_channel_cd <> '' AND distribution_channel_desc <> '' AND distribution_channel_type <> '', false
    ) AS valid
    FROM (SELECT trim(COLUMNS('^[^_].*'), ' ') AS '\0', COLUMNS('^_') FROM z_distch)
),
materials AS (
    SELECT *, coalesce(material_id <> '' AND material_type <> '', false) AS valid,
        if(regexp_full_match(changed_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND changed_at > '0001',
            try_cast(changed_at AS TIMESTAMP), NULL) AS _changed
    FROM (SELECT trim(COLUMNS('^[^_].*'), ' ') AS '\0', COLUMNS('^_') FROM z_material)
),
centers AS (
    SELECT *, coalesce(profit_center_cd <> '', false) AS valid,
        if(regexp_full_match(valid_from, '\d\d\.\d\d\.\d{4}') AND valid_from NOT LIKE '%0000',
            try_strptime(valid_from, '%d.%m.%Y')::DATE, NULL) AS _first_day,
        if(regexp_full_match(valid_to, '\d\d\.\d\d\.\d{4}') AND valid_to NOT LIKE '%0000',
            try_strptime(valid_to, '%d.%m.%Y')::DATE, NULL) AS _last_day
    FROM (SELECT trim(COLUMNS('^[^_].*'), ' ') AS '\0', COLUMNS('^_') FROM z_prfcent)
),
product_groups AS (
    SELECT *, coalesce(product_group_hierarchy <> '', false) AS valid
    FROM (SELECT trim(COLUMNS('^[^_].*'), ' ') AS '\0', COLUMNS('^_') FROM z_prodgrp)
),
all_keys (table_name, business_key, load_date, valid) AS (
    SELECT 'z_date', id_date, _load_date, valid FROM dates
    UNION ALL SELECT 'z_distch', distribution_channel_cd, _load_date, valid FROM channels
    UNION ALL SELECT 'z_material', material_id, _load_date, valid FROM materials
    UNION ALL SELECT 'z_prfcent', profit_center_cd, _load_date, valid FROM centers
    UNION ALL SELECT 'z_prodgrp', product_group_hierarchy, _load_date, valid FROM product_groups
),

-- The same with the required columns that a row lacks, and its rank among its key's valid rows.
ranked_dates AS (
    SELECT *, concat_ws(',', if(id_date <> '', NULL, 'ID_DATE'), if(date_ IS NULL, 'DATE', NULL)) AS _missing,
        row_number() OVER (
            PARTITION BY valid, id_date ORDER BY _ingestion_time, date_, year_, month_, day_, fiscal_period) AS _rank
    FROM dates
),
ranked_channels AS (
    SELECT *, concat_ws(',',
            if(distribution_channel_cd <> '', NULL, 'DISTRIBUTION_CHANNEL_CD'),
            if(distribution_channel_desc <> '', NULL, 'DISTRIBUTION_CHANNEL_DESC'),
            if(distribution_channel_type <> '', NULL, 'DISTRIBUTION_CHANNEL_TYPE')) AS _missing,
        row_number() OVER (
            PARTITION BY valid, distribution_channel_cd
            ORDER BY _ingestion_time, distribution_channel_desc, distribution_channel_type) AS _rank
    FROM channels
),
ranked_materials AS (
    SELECT *,
        concat_ws(',', if(material_id <> '', NULL, 'MATERIAL_ID'), if(material_type <> '', NULL, 'MATERIAL_TYPE'))
            AS _missing,
        [material_type, material_desc, plant_cd, base_unit, product_group_hierarchy, profit_center_cd,
            distribution_channel_cd, barcode, successor_id, standard_price, net_weight, created_on, changed_at,
            deletion_flag] AS _values,
        row_number() OVER (PARTITION BY valid, material_id ORDER BY _ingestion_time, _values) AS _rank
    FROM materials
),
ranked_centers AS (
    SELECT *, if(valid, '', 'PROFIT_CENTER_CD') AS _missing,
        [profit_center_desc, company_cd, parent_center_cd, valid_from, valid_to] AS _values,
        row_number() OVER (PARTITION BY profit_center_cd ORDER BY _ingestion_time, _values) AS _rank
    FROM centers
),
ranked_groups AS (
    SELECT *, if(valid, '', 'PRODUCT_GROUP_HIERARCHY') AS _missing,
        row_number() OVER (
            PARTITION BY product_group_hierarchy
            ORDER BY _ingestion_time, product_group_desc, parent_hierarchy, division_cd) AS _rank
    FROM product_groups
)
