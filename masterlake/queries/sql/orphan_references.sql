WITH used AS (
    SELECT column_name, code, count(*) AS row_count, count(DISTINCT material_id) AS material_count,
        CASE column_name WHEN 'product_group_hierarchy' THEN 'z_prodgrp' WHEN 'profit_center_cd' THEN 'z_prfcent'
            WHEN 'distribution_channel_cd' THEN 'z_distch' ELSE 'z_material' END AS target
    FROM materials
    UNPIVOT (code FOR column_name IN (product_group_hierarchy, profit_center_cd, distribution_channel_cd, successor_id))
    WHERE valid AND code <> ''
    GROUP BY column_name, code
)
SELECT column_name, code, row_count, material_count,
    if(EXISTS (FROM all_keys WHERE table_name = target AND business_key = code), 'QUARANTINED', 'UNKNOWN') AS cause
FROM used
WHERE NOT EXISTS (FROM all_keys WHERE table_name = target AND business_key = code AND valid)
