WITH texts AS (
    SELECT [
        trim(fields[list_position(names, name)], ' ')
        FOR name IN ['DOCUMENT_NO', 'LINE_NO', 'MATERIAL_ID', 'POSTED_AT', 'AMOUNT']
    ] AS v
    FROM csv_records WHERE folder = 'z_posting' AND NOT list_contains(names, '') AND list_unique(names) = len(names)
),
postings AS (
    SELECT v[1] AS document_no, v[2] AS line_no, v[3] AS material_id,
        if(regexp_full_match(v[4], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND v[4] > '0001',
            try_cast(v[4] AS TIMESTAMP), NULL) AS posted_at,
        try_cast(regexp_extract(v[5], '^[+-]?\d{1,13}(\.\d{1,2})?$') AS DECIMAL(15, 2)) AS amount
    FROM texts
),
versions AS (
    SELECT *, lead(version_at) OVER (PARTITION BY material_id ORDER BY version_at) AS next_at
    FROM (
        SELECT material_id, material_type, product_group_hierarchy, profit_center_cd, _changed AS version_at
        FROM materials WHERE valid AND _changed IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY material_id, _changed
            ORDER BY _ingestion_time DESC, material_type, product_group_hierarchy, profit_center_cd) = 1
    )
)
SELECT p.*, material_type, product_group_hierarchy, profit_center_cd, version_at,
    CASE WHEN version_at IS NOT NULL THEN 'MATCHED'
        WHEN NOT EXISTS (FROM versions k WHERE k.material_id = p.material_id) THEN 'UNKNOWN_MATERIAL'
        WHEN posted_at IS NULL THEN 'NO_TIME' ELSE 'TOO_EARLY' END AS status
FROM postings p LEFT JOIN versions v
    ON p.material_id = v.material_id AND version_at <= posted_at AND posted_at < coalesce(next_at, 'infinity')
