WITH states AS (
    SELECT material_id, _changed AS valid_from, [material_type, product_group_hierarchy, profit_center_cd] AS tracked
    FROM materials WHERE valid AND _changed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY material_id, _changed ORDER BY _ingestion_time DESC, tracked) = 1
),
starts AS (
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY material_id ORDER BY valid_from)
)
SELECT material_id, row_number() OVER in_time AS version_number,
    tracked[1] AS material_type, tracked[2] AS product_group_hierarchy, tracked[3] AS profit_center_cd,
    valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY material_id ORDER BY valid_from)
