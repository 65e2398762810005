SELECT material_id, profit_center_cd, change_day,
    max(_last_day) FILTER (_last_day < change_day) AS last_valid_day,
    min(_first_day) FILTER (_first_day > change_day) AS next_valid_day
FROM (
    SELECT DISTINCT material_id, profit_center_cd, _changed::DATE AS change_day
    FROM materials WHERE material_id <> '' AND profit_center_cd <> '' AND _changed IS NOT NULL
)
JOIN (SELECT DISTINCT profit_center_cd, _first_day, _last_day FROM centers WHERE _first_day <= _last_day)
    USING (profit_center_cd)
GROUP BY material_id, profit_center_cd, change_day
HAVING NOT bool_or(change_day BETWEEN _first_day AND _last_day)
