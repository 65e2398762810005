WITH days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day,
        max(load_date) AS last_watched
    FROM all_keys
),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY folder ORDER BY day))::INTEGER AS run
    FROM (SELECT *, unnest((SELECT list(folder) FROM expected)) AS folder FROM days)
    ANTI JOIN all_keys ON folder = table_name AND day = load_date
)
SELECT folder AS table_name, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS missed_days,
    bool_or(day = last_watched) AS still_open
FROM missed
GROUP BY folder, run
