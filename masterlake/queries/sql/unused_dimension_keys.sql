WITH used (target, code) AS (
    SELECT 'z_prodgrp', product_group_hierarchy FROM materials WHERE valid
    UNION SELECT 'z_prfcent', profit_center_cd FROM materials WHERE valid
    UNION SELECT 'z_distch', distribution_channel_cd FROM materials WHERE valid
    UNION SELECT 'z_prodgrp', parent_hierarchy FROM product_groups WHERE valid
    UNION SELECT 'z_prfcent', parent_center_cd FROM centers WHERE valid
)
SELECT table_name, business_key, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM all_keys ANTI JOIN used ON table_name = target AND business_key = code
WHERE valid AND table_name IN ('z_prodgrp', 'z_prfcent', 'z_distch')
GROUP BY ALL
