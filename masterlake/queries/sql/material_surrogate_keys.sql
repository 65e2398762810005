SELECT row_number() OVER (ORDER BY min(_load_date) >= DATE '2024-03-01', md5(material_id)) AS surrogate_key,
    material_id AS business_key, min(_load_date) AS first_load_date
FROM materials
WHERE valid
GROUP BY material_id
