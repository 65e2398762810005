SELECT profit_center_cd AS PROFIT_CENTER_CD, profit_center_desc AS PROFIT_CENTER_DESC, company_cd AS COMPANY_CD,
    parent_center_cd AS PARENT_CENTER_CD, valid_from AS VALID_FROM, valid_to AS VALID_TO,
    if(_rank = 1, 'UNIQUE', 'DUPLICATE') AS row_class
FROM ranked_centers
