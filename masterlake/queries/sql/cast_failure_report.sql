WITH rules (table_name, column_name) AS (VALUES
    ('z_date', 'date_'), ('z_date', 'year_'), ('z_date', 'month_'), ('z_date', 'day_'),
    ('z_material', 'created_on'), ('z_material', 'net_weight'), ('z_material', 'standard_price'),
    ('z_prfcent', 'valid_from'), ('z_prfcent', 'valid_to')
),
counted AS (
    SELECT column_name, v, count(*) AS n, regexp_extract(v, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS number
    FROM (
        SELECT column_name, v FROM date_texts UNPIVOT (v FOR column_name IN (date_, year_, month_, day_))
        UNION ALL
        SELECT column_name, v FROM materials UNPIVOT (v FOR column_name IN (created_on, net_weight, standard_price))
        UNION ALL
        SELECT column_name, v FROM centers UNPIVOT (v FOR column_name IN (valid_from, valid_to))
    )
    WHERE v <> '' GROUP BY ALL
),
judged AS (
    SELECT *, CASE
        WHEN column_name = 'date_' THEN
            regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v > '0001' AND try_cast(v AS DATE) IS NOT NULL
        WHEN column_name IN ('year_', 'month_', 'day_') THEN
            regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS INTEGER) IS NOT NULL
        WHEN column_name = 'net_weight' THEN number <> ''
        WHEN column_name = 'standard_price' THEN try_cast(number AS DECIMAL(13, 2)) IS NOT NULL
        ELSE regexp_full_match(v, '\d\d\.\d\d\.\d{4}') AND year(try_strptime(v, '%d.%m.%Y')) > 0
    END IS NOT TRUE AS fails
    FROM counted
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS filled_values,
    coalesce(sum(n) FILTER (fails), 0)::BIGINT AS failed_values, count(*) FILTER (fails) AS distinct_failures,
    first(v ORDER BY n DESC, v) FILTER (fails) AS top_failure, coalesce(max(n) FILTER (fails), 0) AS top_failure_count
FROM rules LEFT JOIN judged USING (column_name)
GROUP BY ALL
