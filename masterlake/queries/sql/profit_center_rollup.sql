WITH RECURSIVE links AS (
    SELECT profit_center_cd AS code, parent_center_cd AS parent, coalesce(n, 0) AS own
    FROM ranked_centers
    LEFT JOIN (SELECT profit_center_cd, count(*) AS n FROM ranked_materials WHERE valid AND _rank = 1 GROUP BY ALL)
        USING (profit_center_cd)
    WHERE valid AND _rank = 1
),
subtrees AS (
    SELECT code AS top, code, own FROM links
    UNION
    SELECT top, l.code, l.own FROM subtrees s JOIN links l ON l.parent = s.code
)
SELECT top AS profit_center_cd, count(*) AS subtree_centers, max(own) FILTER (code = top) AS own_materials,
    sum(own)::BIGINT AS total_materials
FROM subtrees
GROUP BY top
