SELECT v[1] AS material_id, v[2] AS material_type, v[3] AS material_desc, v[4] AS plant_cd, v[5] AS base_unit,
    v[6] AS product_group_hierarchy, v[7] AS profit_center_cd, v[8] AS distribution_channel_cd, v[9] AS barcode,
    v[10] AS successor_id, v[11] AS standard_price, v[12] AS net_weight, v[13] AS created_on,
    v[14] AS changed_at, v[15] AS deletion_flag,
    'unknown' AS _pipeline_run_id, file_path AS _source_file, folder AS _source_folder, delimiter AS _delimiter_used
FROM loaded_records
WHERE folder = 'z_material'
