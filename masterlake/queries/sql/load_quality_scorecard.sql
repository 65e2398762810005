SELECT table_name, load_date, count(*) AS total_rows, count(*) FILTER (NOT valid) AS bad_rows,
    count(*) FILTER (coalesce(business_key, '') = '') AS blank_key_rows,
    count(*) FILTER (valid AND n = 1) AS new_keys, count(*) FILTER (valid AND n > 1) AS duplicate_rows,
    bad_rows / total_rows AS bad_share
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, business_key, valid ORDER BY load_date) AS n FROM all_keys)
GROUP BY table_name, load_date
