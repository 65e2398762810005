SELECT material_id,
    first(material_type ORDER BY _ingestion_time DESC, material_type)
        FILTER (material_type <> '') AS material_type,
    first(material_desc ORDER BY _ingestion_time DESC, material_desc)
        FILTER (material_desc <> '') AS material_desc,
    first(base_unit ORDER BY _ingestion_time DESC, base_unit)
        FILTER (base_unit <> '') AS base_unit,
    first(product_group_hierarchy ORDER BY _ingestion_time DESC, product_group_hierarchy)
        FILTER (product_group_hierarchy <> '') AS product_group_hierarchy,
    first(profit_center_cd ORDER BY _ingestion_time DESC, profit_center_cd)
        FILTER (profit_center_cd <> '') AS profit_center_cd,
    first(distribution_channel_cd ORDER BY _ingestion_time DESC, distribution_channel_cd)
        FILTER (distribution_channel_cd <> '') AS distribution_channel_cd,
    first(barcode ORDER BY _ingestion_time DESC, barcode)
        FILTER (barcode <> '') AS barcode,
    first(standard_price ORDER BY _ingestion_time DESC, standard_price)
        FILTER (standard_price <> '') AS standard_price,
    first(net_weight ORDER BY _ingestion_time DESC, net_weight)
        FILTER (net_weight <> '') AS net_weight,
    count(*) AS source_rows
FROM materials
WHERE material_id <> ''
GROUP BY material_id
