SELECT *, median(row_count) OVER earlier AS usual_rows,
    CASE WHEN count(*) OVER earlier < 7 THEN 'UNKNOWN'
        WHEN row_count > 3 * usual_rows THEN 'HIGH'
        WHEN 3 * row_count < usual_rows THEN 'LOW' ELSE 'NORMAL' END AS verdict
FROM (SELECT table_name, load_date, count(*) AS row_count FROM all_keys GROUP BY ALL)
WINDOW earlier AS (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
