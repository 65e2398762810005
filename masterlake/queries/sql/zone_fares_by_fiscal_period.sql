WITH calendar AS (
    SELECT date_, first(fiscal_period ORDER BY _ingestion_time, fiscal_period) AS fiscal_period
    FROM dates WHERE valid AND fiscal_period <> '' GROUP BY date_
)
SELECT fiscal_period, pickup_zip, count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM taxi_trips LEFT JOIN calendar ON pickup_at::DATE = date_
GROUP BY ALL
