SELECT _load_date AS load_date, count(*) AS row_count, count(*) FILTER (lag_days > 1) AS late_rows,
    max(lag_days)::INTEGER AS max_lag_days, avg(lag_days) AS mean_lag_days,
    count(*) FILTER (known > _changed) AS outdated_rows
FROM (
    SELECT *, _load_date - _changed::DATE AS lag_days, max(_changed) OVER (
        PARTITION BY material_id ORDER BY _load_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS known
    FROM materials WHERE material_id <> '' AND _changed IS NOT NULL
)
GROUP BY _load_date
