SELECT distribution_channel_cd AS DISTRIBUTION_CHANNEL_CD, distribution_channel_desc AS DISTRIBUTION_CHANNEL_DESC,
    distribution_channel_type AS DISTRIBUTION_CHANNEL_TYPE,
    'unknown' AS _silver_pipeline_run_id, 'z_distch' AS _source_bronze_table
FROM ranked_channels
WHERE valid AND _rank = 1
