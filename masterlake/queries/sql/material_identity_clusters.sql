WITH RECURSIVE marks AS (
    SELECT material_id, 'barcode' AS kind, barcode AS mark
    FROM materials WHERE material_id <> '' AND regexp_full_match(barcode, '\d{13}') AND barcode <> '0000000000000'
    UNION
    SELECT material_id, 'id',
        ltrim(translate(material_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')
    FROM materials WHERE material_id <> ''
),
links AS (SELECT DISTINCT a.material_id AS a, b.material_id AS b FROM marks a JOIN marks b USING (kind, mark)),
reached AS (
    FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS material_id, min(b) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY a
