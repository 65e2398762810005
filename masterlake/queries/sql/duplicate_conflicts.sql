WITH variants (folder, business_key, v) AS (
    SELECT 'z_date', id_date, [date_, year_, month_, day_, fiscal_period] FROM date_texts WHERE valid
    UNION ALL SELECT 'z_distch', distribution_channel_cd, [distribution_channel_desc, distribution_channel_type]
        FROM channels WHERE valid
    UNION ALL SELECT 'z_material', material_id, _values FROM ranked_materials WHERE valid
    UNION ALL SELECT 'z_prfcent', profit_center_cd, _values FROM ranked_centers WHERE valid
    UNION ALL SELECT 'z_prodgrp', product_group_hierarchy, [product_group_desc, parent_hierarchy, division_cd]
        FROM product_groups WHERE valid
)
SELECT folder AS table_name, business_key, row_count, len(found) AS variant_count,
    array_to_string([
        wanted[i + 1] FOR i IN range(1, len(wanted)) IF len([v FOR v IN found IF v[i] IS DISTINCT FROM found[1][i]]) > 0
    ], ',') AS conflicting_columns
FROM (SELECT folder, business_key, count(*) AS row_count, list(DISTINCT v) AS found FROM variants GROUP BY ALL)
JOIN expected USING (folder)
WHERE len(found) > 1
