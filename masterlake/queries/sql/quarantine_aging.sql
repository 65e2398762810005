WITH seen AS (
    SELECT *, max(load_date) OVER (PARTITION BY table_name) AS latest_load,
        max(load_date) FILTER (NOT valid) OVER (PARTITION BY table_name, business_key) AS last_bad_date
    FROM all_keys
)
SELECT table_name, business_key, count(*) FILTER (NOT valid) AS bad_rows,
    min(load_date) FILTER (NOT valid) AS first_bad_date, last_bad_date,
    min(load_date) FILTER (valid AND load_date >= last_bad_date) AS resolved_date,
    CASE WHEN resolved_date IS NOT NULL THEN 'RESOLVED' WHEN bool_or(valid) THEN 'OPEN' ELSE 'NEVER_VALID' END AS status,
    (coalesce(resolved_date, latest_load) - first_bad_date)::INTEGER AS age_days
FROM seen
WHERE business_key <> '' AND last_bad_date IS NOT NULL
GROUP BY table_name, business_key, last_bad_date, latest_load
