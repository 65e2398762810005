SELECT id_date AS ID_DATE, date_ AS "DATE", year_ AS "YEAR", month_ AS "MONTH", day_ AS "DAY",
    fiscal_period AS FISCAL_PERIOD, distribution_channel_cd AS DISTRIBUTION_CHANNEL_CD,
    distribution_channel_desc AS DISTRIBUTION_CHANNEL_DESC,
    distribution_channel_type AS DISTRIBUTION_CHANNEL_TYPE, material_id AS MATERIAL_ID,
    material_type AS MATERIAL_TYPE, material_desc AS MATERIAL_DESC, plant_cd AS PLANT_CD,
    base_unit AS BASE_UNIT, product_group_hierarchy AS PRODUCT_GROUP_HIERARCHY,
    profit_center_cd AS PROFIT_CENTER_CD, barcode AS BARCODE, successor_id AS SUCCESSOR_ID,
    standard_price AS STANDARD_PRICE, net_weight AS NET_WEIGHT, created_on AS CREATED_ON,
    changed_at AS CHANGED_AT, deletion_flag AS DELETION_FLAG, profit_center_desc AS PROFIT_CENTER_DESC,
    company_cd AS COMPANY_CD, parent_center_cd AS PARENT_CENTER_CD, valid_from AS VALID_FROM,
    valid_to AS VALID_TO, product_group_desc AS PRODUCT_GROUP_DESC, parent_hierarchy AS PARENT_HIERARCHY,
    division_cd AS DIVISION_CD,
    if(valid, 'DUPLICATE', 'BAD_RECORD') AS _quarantine_type,
    if(valid, 'DUPLICATE_RECORD_FOUND', 'MANDATORY_COLUMNS_MISSING_OR_BLANK') AS _quarantine_reason,
    nullif(_missing, '') AS _missing_required_cols, 'unknown' AS _silver_pipeline_run_id, _source_bronze_table
FROM (
    SELECT *, 'z_date' AS _source_bronze_table FROM ranked_dates
    UNION ALL BY NAME SELECT *, 'z_distch' AS _source_bronze_table FROM ranked_channels
    UNION ALL BY NAME SELECT *, 'z_material' AS _source_bronze_table FROM ranked_materials
    UNION ALL BY NAME SELECT *, 'z_prfcent' AS _source_bronze_table FROM ranked_centers
    UNION ALL BY NAME SELECT *, 'z_prodgrp' AS _source_bronze_table FROM ranked_groups
)
WHERE NOT valid OR _rank > 1
