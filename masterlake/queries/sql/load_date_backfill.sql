SELECT _load_date AS load_date, if(redone, 'backfill', 'initial') AS run_id, count(*) AS row_count,
    count(DISTINCT material_id) AS material_count, count(*) FILTER (NOT valid) AS untyped_rows
FROM (SELECT *, _load_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AS redone FROM materials)
WHERE if(redone, valid, material_id <> '')
GROUP BY ALL
