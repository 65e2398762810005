SELECT date_trunc('hour', pickup_at) AS hour_start, pickup_zip, count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM taxi_trips
WHERE pickup_at IS NOT NULL
GROUP BY ALL
