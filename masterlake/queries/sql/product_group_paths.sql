WITH RECURSIVE links AS (
    SELECT product_group_hierarchy AS code, nullif(parent_hierarchy, '') AS parent
    FROM ranked_groups WHERE valid AND _rank = 1
),
below AS (
    SELECT code, if(parent IS NULL, 'ROOTED', 'ORPHANED') AS status, code AS top_group, 1 AS depth, code AS path
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT code FROM links)
    UNION ALL
    SELECT l.code, status, top_group, depth + 1, path || '/' || l.code FROM below b JOIN links l ON l.parent = b.code
)
SELECT code AS product_group_hierarchy, coalesce(status, 'LOOPED') AS status, top_group, depth, path
FROM links LEFT JOIN below USING (code)
