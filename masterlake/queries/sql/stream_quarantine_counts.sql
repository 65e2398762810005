SELECT table_name, _load_date AS load_date, _missing AS missing_columns, count(*) AS bad_rows,
    max(_ingestion_time) AS last_seen_at
FROM (
    SELECT *, 'z_date' AS table_name FROM ranked_dates
    UNION ALL BY NAME SELECT *, 'z_distch' AS table_name FROM ranked_channels
    UNION ALL BY NAME SELECT *, 'z_material' AS table_name FROM ranked_materials
    UNION ALL BY NAME SELECT *, 'z_prfcent' AS table_name FROM ranked_centers
    UNION ALL BY NAME SELECT *, 'z_prodgrp' AS table_name FROM ranked_groups
)
WHERE NOT valid
GROUP BY ALL
