SELECT material_id, material_type, material_desc, m.product_group_hierarchy, product_group_desc,
    m.profit_center_cd, profit_center_desc, company_cd,
    m.distribution_channel_cd, distribution_channel_desc, distribution_channel_type,
    coalesce(g.valid AND p.valid AND c.valid, false) AS fully_matched
FROM (FROM ranked_materials WHERE valid AND _rank = 1) m
LEFT JOIN (FROM ranked_groups WHERE valid AND _rank = 1) g USING (product_group_hierarchy)
LEFT JOIN (FROM ranked_centers WHERE valid AND _rank = 1) p USING (profit_center_cd)
LEFT JOIN (FROM ranked_channels WHERE valid AND _rank = 1) c USING (distribution_channel_cd)
