WITH ranked (folder, business_key, v, valid, place, gone) AS (
    SELECT 'z_date', id_date, [date_::TEXT, year_::TEXT, month_::TEXT, day_::TEXT, fiscal_period],
        valid, _rank, _pipeline_run_id = 'unknown' FROM ranked_dates
    UNION ALL SELECT 'z_distch', distribution_channel_cd, [distribution_channel_desc, distribution_channel_type],
        valid, _rank, _pipeline_run_id = 'unknown' FROM ranked_channels
    UNION ALL SELECT 'z_material', material_id, _values, valid, _rank, _pipeline_run_id = 'unknown'
        FROM ranked_materials
    UNION ALL SELECT 'z_prfcent', profit_center_cd, _values, valid, _rank, _pipeline_run_id = 'unknown'
        FROM ranked_centers
    UNION ALL SELECT 'z_prodgrp', product_group_hierarchy, [product_group_desc, parent_hierarchy, division_cd],
        valid, _rank, _pipeline_run_id = 'unknown' FROM ranked_groups
),
compared AS (
    SELECT *, array_to_string([wanted[i + 1] FOR i IN range(1, len(wanted)) IF was[i] IS DISTINCT FROM now[i]], ',')
        AS changed
    FROM (
        SELECT folder, business_key, count(*) FILTER (gone) AS withdrawn_rows, count(*) FILTER (NOT gone) AS remaining,
            first(v ORDER BY place) FILTER (valid) AS was, first(v ORDER BY place) FILTER (valid AND NOT gone) AS now
        FROM ranked WHERE business_key <> '' GROUP BY ALL
    ) JOIN expected USING (folder)
    WHERE withdrawn_rows > 0
)
SELECT folder AS table_name, business_key, withdrawn_rows, remaining - (now IS NOT NULL)::INT AS quarantine_rows,
    CASE WHEN was IS NULL THEN 'ABSENT' WHEN now IS NULL THEN 'REMOVED' WHEN changed <> '' THEN 'REPLACED'
        ELSE 'KEPT' END AS outcome,
    if(outcome = 'REPLACED', changed, NULL) AS changed_columns
FROM compared
