WITH RECURSIVE links AS (
    SELECT material_id, first(successor_id ORDER BY _ingestion_time DESC, successor_id) AS successor_id
    FROM materials WHERE material_id <> '' AND successor_id <> '' GROUP BY material_id
),
ended AS (
    SELECT material_id, successor_id AS final_id, 1 AS hops
    FROM links WHERE successor_id NOT IN (SELECT material_id FROM links)
    UNION ALL
    SELECT l.material_id, final_id, hops + 1 FROM ended e JOIN links l ON l.successor_id = e.material_id
)
SELECT material_id, successor_id,
    CASE WHEN final_id IS NULL THEN 'LOOPED'
        WHEN final_id IN (SELECT material_id FROM materials) THEN 'RESOLVED' ELSE 'DANGLING' END AS status,
    final_id, hops
FROM links LEFT JOIN ended USING (material_id)
