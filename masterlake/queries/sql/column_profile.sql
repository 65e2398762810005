-- Each table gets one more row, of weight 0, so that the columns of an empty table are listed too.
WITH cells AS (
    SELECT 'z_date' AS table_name, column_name, raw, _weight
    FROM (SELECT *, 1 AS _weight FROM z_date UNION ALL BY NAME SELECT 0 AS _weight)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'z_distch' AS table_name, column_name, raw, _weight
    FROM (SELECT *, 1 AS _weight FROM z_distch UNION ALL BY NAME SELECT 0 AS _weight)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'z_material' AS table_name, column_name, raw, _weight
    FROM (SELECT *, 1 AS _weight FROM z_material UNION ALL BY NAME SELECT 0 AS _weight)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'z_prfcent' AS table_name, column_name, raw, _weight
    FROM (SELECT *, 1 AS _weight FROM z_prfcent UNION ALL BY NAME SELECT 0 AS _weight)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'z_prodgrp' AS table_name, column_name, raw, _weight
    FROM (SELECT *, 1 AS _weight FROM z_prodgrp UNION ALL BY NAME SELECT 0 AS _weight)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^[^_]')))
),
counted AS (
    SELECT *, count(v) OVER (PARTITION BY table_name, column_name, v) AS uses
    FROM (SELECT *, nullif(trim(raw, ' '), '') AS v FROM cells)
)
SELECT table_name, column_name, sum(_weight)::BIGINT AS row_count, (sum(_weight) - count(raw))::BIGINT AS null_count,
    count(raw) - count(v) AS empty_count, count(*) FILTER (raw <> v) AS padded_count,
    count(DISTINCT v) AS distinct_count, min(length(v))::INTEGER AS min_length, max(length(v))::INTEGER AS max_length,
    first(v ORDER BY uses DESC, v) AS top_value, nullif(max(uses), 0) AS top_count
FROM counted
GROUP BY ALL
