SELECT profit_center_cd AS PROFIT_CENTER_CD, profit_center_desc AS PROFIT_CENTER_DESC, company_cd AS COMPANY_CD,
    parent_center_cd AS PARENT_CENTER_CD, valid_from AS VALID_FROM, valid_to AS VALID_TO,
    _ingestion_time AS last_loaded_at, count(*) OVER (PARTITION BY profit_center_cd) AS delivery_count
FROM ranked_centers
WHERE valid
QUALIFY row_number() OVER (PARTITION BY profit_center_cd ORDER BY _ingestion_time DESC, _values) = 1
