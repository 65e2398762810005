WITH named (table_name, business_key, load_date, parent, loaded_at) AS (
    SELECT 'z_prodgrp', product_group_hierarchy, _load_date, parent_hierarchy, _ingestion_time
    FROM product_groups WHERE valid
    UNION ALL SELECT 'z_prfcent', profit_center_cd, _load_date, parent_center_cd, _ingestion_time
    FROM centers WHERE valid
),
daily AS (
    SELECT table_name, business_key, load_date, first(parent ORDER BY loaded_at DESC, parent) AS new_parent
    FROM named WHERE parent <> '' GROUP BY ALL
)
SELECT table_name, business_key, load_date,
    lag(new_parent) OVER (PARTITION BY table_name, business_key ORDER BY load_date) AS old_parent, new_parent
FROM daily
QUALIFY old_parent <> new_parent
