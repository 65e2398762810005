WITH candidates AS (
    SELECT if(i = j, wanted[i], wanted[i] || ',' || wanted[j]) AS key_columns, i, j
    FROM (SELECT *, unnest(range(i, 7)) AS j FROM (SELECT *, unnest(range(1, 7)) AS i FROM expected))
    WHERE folder = 'z_prfcent'
),
records AS (SELECT DISTINCT list_prepend(profit_center_cd, _values) AS v FROM ranked_centers),
key_values AS (
    SELECT i, j, v[i] AS a, v[j] AS b, count(*) AS n
    FROM (SELECT *, unnest(range(i, 7)) AS j FROM (SELECT *, unnest(range(1, 7)) AS i FROM records))
    GROUP BY ALL
)
SELECT key_columns, coalesce(sum(n), 0)::BIGINT AS record_count, count(n) AS distinct_keys,
    coalesce(max(n), 0) AS largest_group,
    coalesce(sum(n) FILTER (coalesce(a, '') = '' OR coalesce(b, '') = ''), 0)::BIGINT AS blank_records,
    distinct_keys = record_count AND blank_records = 0 AS is_key
FROM candidates LEFT JOIN key_values USING (i, j)
GROUP BY key_columns
