WITH uses (table_name, code, used_on) AS (
    SELECT 'z_prodgrp', product_group_hierarchy, _load_date FROM materials WHERE valid
    UNION ALL SELECT 'z_prfcent', profit_center_cd, _load_date FROM materials WHERE valid
    UNION ALL SELECT 'z_distch', distribution_channel_cd, _load_date FROM materials WHERE valid
),
deliveries AS (
    SELECT table_name, business_key AS code, min(load_date) AS delivered_date FROM all_keys WHERE valid GROUP BY ALL
)
SELECT table_name, code, delivered_date, min(used_on) AS first_used_date, count(*) AS waiting_rows,
    (delivered_date - first_used_date)::INTEGER AS days_late
FROM uses JOIN deliveries USING (table_name, code)
WHERE used_on < delivered_date
GROUP BY table_name, code, delivered_date
