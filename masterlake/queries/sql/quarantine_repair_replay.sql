WITH donors AS (
    SELECT material_id AS donor_id, _ingestion_time AS donor_time, min(material_type) AS repaired_type
    FROM materials WHERE valid GROUP BY ALL
)
SELECT material_id, _source_file, _ingestion_time,
    CASE WHEN coalesce(material_id, '') = '' THEN 'NO_KEY' WHEN donor_id IS NULL THEN 'NO_DONOR' ELSE 'REPAIRED' END
        AS outcome,
    repaired_type, donor_time
FROM (FROM materials WHERE NOT valid) ASOF LEFT JOIN donors ON material_id = donor_id AND _ingestion_time >= donor_time
