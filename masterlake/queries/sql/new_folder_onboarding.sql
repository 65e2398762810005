WITH cells AS (
    SELECT file_path, line_number, name, trim(fields[list_position(names, name)], ' ') AS value
    FROM (
        SELECT *, unnest(names) AS name FROM csv_records
        WHERE folder = 'Z-Plant' AND NOT list_contains(names, '') AND list_unique(names) = len(names)
    )
),
plants AS (
    SELECT DISTINCT map_from_entries(list((name, value) ORDER BY name) FILTER (value IS NOT NULL)) AS plant
    FROM cells GROUP BY file_path, line_number
)
SELECT plant['PLANT_CD'] AS PLANT_CD, plant['PLANT_NAME'] AS PLANT_NAME, plant['COMPANY_CD'] AS COMPANY_CD,
    plant['REGION_CD'] AS REGION_CD, plant['FLOOR_AREA_M'] AS FLOOR_AREA_M, 'z_plant' AS _source_bronze_table
FROM plants
