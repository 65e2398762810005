SELECT *, row_count > 5 AS passed
FROM (
    SELECT 'z_date' AS table_name, count(*) AS row_count FROM z_date
    UNION ALL SELECT 'z_distch', count(*) FROM z_distch
    UNION ALL SELECT 'z_material', count(*) FROM z_material
    UNION ALL SELECT 'z_prfcent', count(*) FROM z_prfcent
    UNION ALL SELECT 'z_prodgrp', count(*) FROM z_prodgrp
    UNION ALL SELECT 'taxi_trips', count(*) FROM taxi_trips
)
