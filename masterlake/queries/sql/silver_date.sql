SELECT id_date AS ID_DATE, date_ AS "DATE", year_ AS "YEAR", month_ AS "MONTH", day_ AS "DAY",
    fiscal_period AS FISCAL_PERIOD,
    'unknown' AS _silver_pipeline_run_id, 'z_date' AS _source_bronze_table
FROM ranked_dates
WHERE valid AND _rank = 1
