SELECT folder AS table_name, count(valid) AS bronze_rows,
    count(DISTINCT business_key) FILTER (valid) AS silver_rows,
    count(*) FILTER (NOT valid) AS bad_rows,
    bronze_rows - silver_rows - bad_rows AS duplicate_rows
FROM expected LEFT JOIN all_keys ON folder = table_name
GROUP BY folder
