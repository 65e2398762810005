WITH periods AS (
    SELECT DISTINCT profit_center_cd, _first_day AS valid_from, _last_day AS valid_to
    FROM centers WHERE valid AND _first_day IS NOT NULL AND _last_day IS NOT NULL
)
SELECT profit_center_cd, valid_from, valid_to,
    CASE WHEN valid_to < valid_from THEN 'REVERSED' WHEN reach IS NULL THEN 'FIRST'
        WHEN valid_from <= reach THEN 'OVERLAP' WHEN valid_from = reach + 1 THEN 'ADJACENT' ELSE 'GAP' END AS finding,
    CASE finding WHEN 'OVERLAP' THEN least(valid_to, reach) - valid_from + 1
        WHEN 'GAP' THEN valid_from - reach - 1 ELSE 0 END::INTEGER AS day_count
FROM (
    SELECT *, max(valid_to) OVER (
        PARTITION BY profit_center_cd, valid_to < valid_from ORDER BY valid_from, valid_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM periods
)
