SELECT material_id AS MATERIAL_ID,
    try_cast(regexp_extract(plant_cd, '^[+-]?\d+$') AS INTEGER) AS PLANT_CD,
    try_cast(regexp_extract(barcode, '^[+-]?\d+$') AS BIGINT) AS BARCODE,
    try_cast(regexp_extract(standard_price, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(13, 2))
        AS STANDARD_PRICE,
    if(isfinite(weight), weight, NULL) AS NET_WEIGHT,
    if(regexp_full_match(created_on, '\d\d\.\d\d\.\d{4}') AND created_on NOT LIKE '%0000',
        try_strptime(created_on, '%d.%m.%Y')::DATE, NULL) AS CREATED_ON
FROM (
    SELECT *, try_cast(regexp_extract(net_weight, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS weight
    FROM materials
)
