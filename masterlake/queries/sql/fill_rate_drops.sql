WITH cells AS (
    SELECT 'z_date' AS table_name, _load_date AS load_date, name, raw
    FROM z_date UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'z_distch', _load_date, name, raw
    FROM z_distch UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'z_material', _load_date, name, raw
    FROM z_material UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'z_prfcent', _load_date, name, raw
    FROM z_prfcent UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'z_prodgrp', _load_date, name, raw
    FROM z_prodgrp UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS('^[^_]')))
),
counted AS (
    SELECT table_name, upper(trim(name, '_')) AS column_name, load_date, count(*) AS row_count,
        count(*) FILTER (trim(raw, ' ') <> '') AS filled_values
    FROM cells GROUP BY ALL
)
SELECT *, filled_values / row_count AS fill_rate,
    (sum(filled_values) OVER earlier)::DOUBLE / (sum(row_count) OVER earlier)::DOUBLE AS usual_fill_rate,
    CASE WHEN count(*) OVER earlier < 7 THEN 'UNKNOWN'
        WHEN usual_fill_rate * row_count - filled_values >= greatest(0.1::DOUBLE * row_count, 10) THEN 'DROPPED'
        ELSE 'NORMAL' END AS verdict
FROM counted
WINDOW earlier AS (PARTITION BY table_name, column_name ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
