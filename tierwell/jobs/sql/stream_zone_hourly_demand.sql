SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
       round(sum(total_amount), 2) AS revenue
FROM silver WHERE pulocationid IS NOT NULL GROUP BY ALL
