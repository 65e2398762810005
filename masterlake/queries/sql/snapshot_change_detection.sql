WITH old AS (
    SELECT material_id, _values AS was FROM ranked_materials WHERE valid AND _load_date < DATE '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY _ingestion_time DESC, _values) = 1
        AND deletion_flag IS DISTINCT FROM 'X'
),
new AS (
    SELECT material_id, _values AS now FROM ranked_materials WHERE valid
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY _ingestion_time DESC, _values) = 1
        AND deletion_flag IS DISTINCT FROM 'X'
)
SELECT material_id,
    CASE WHEN was IS NULL THEN 'INSERTED' WHEN now IS NULL THEN 'DELETED' ELSE 'UPDATED' END AS change_type,
    if(change_type = 'UPDATED', array_to_string([
        names[i + 1] FOR i IN range(1, 15) IF was[i] IS DISTINCT FROM now[i] AND names[i + 1] <> 'CHANGED_AT'
    ], ','), NULL) AS changed_columns
FROM (
    SELECT *, (SELECT wanted FROM expected WHERE folder = 'z_material') AS names
    FROM old FULL JOIN new USING (material_id)
)
WHERE change_type <> 'UPDATED' OR changed_columns <> ''
