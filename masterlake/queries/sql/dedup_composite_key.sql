SELECT material_id AS MATERIAL_ID, material_type AS MATERIAL_TYPE, material_desc AS MATERIAL_DESC,
    plant_cd AS PLANT_CD, base_unit AS BASE_UNIT, product_group_hierarchy AS PRODUCT_GROUP_HIERARCHY,
    profit_center_cd AS PROFIT_CENTER_CD, distribution_channel_cd AS DISTRIBUTION_CHANNEL_CD,
    barcode AS BARCODE, successor_id AS SUCCESSOR_ID, standard_price AS STANDARD_PRICE,
    net_weight AS NET_WEIGHT, created_on AS CREATED_ON, changed_at AS CHANGED_AT, deletion_flag AS DELETION_FLAG,
    count(*) OVER (PARTITION BY material_id, plant_cd) - 1 AS duplicate_rows
FROM ranked_materials
WHERE valid
QUALIFY row_number() OVER (PARTITION BY material_id, plant_cd ORDER BY _rank) = 1
