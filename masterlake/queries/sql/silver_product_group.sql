SELECT product_group_hierarchy AS PRODUCT_GROUP_HIERARCHY, product_group_desc AS PRODUCT_GROUP_DESC,
    parent_hierarchy AS PARENT_HIERARCHY, division_cd AS DIVISION_CD,
    'unknown' AS _silver_pipeline_run_id, 'z_prodgrp' AS _source_bronze_table
FROM ranked_groups
WHERE valid AND _rank = 1
