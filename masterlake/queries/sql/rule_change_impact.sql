WITH judged AS (
    SELECT *, coalesce(base_unit <> '' AND profit_center_cd <> '', false) AS stays FROM ranked_materials WHERE valid
),
winners AS (
    SELECT material_id, count(*) FILTER (NOT stays) AS rows_affected,
        first(_values ORDER BY _rank) AS was, first(_values ORDER BY _rank) FILTER (stays) AS becomes,
        (SELECT wanted FROM expected WHERE folder = 'z_material') AS names
    FROM judged GROUP BY material_id
)
SELECT material_id AS "MATERIAL_ID", rows_affected,
    CASE WHEN becomes IS NULL THEN 'REMOVED' WHEN len(changed) = 0 THEN 'UNCHANGED' ELSE 'REPLACED' END AS effect,
    if(effect = 'REPLACED', array_to_string(changed, ','), NULL) AS changed_columns
FROM (SELECT *, [names[i + 1] FOR i IN range(1, 15) IF was[i] IS DISTINCT FROM becomes[i]] AS changed FROM winners)
WHERE rows_affected > 0
