WITH complete AS (
    SELECT * FROM delivered
    WHERE held_in = if(period IN ('2023-01', '2023-05', '2023-06'), 'trips_resent', 'trips')
      AND total_amount IS NOT NULL
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
)
SELECT stage, year::INT AS year, month::INT AS month, dat_import, count(*) AS trip_count,
       round(sum(total_amount), 2) AS revenue, avg(trunc(passenger_count)) AS mean_passengers
FROM (SELECT 'changed' AS stage, * FROM complete WHERE tpep_dropoff_datetime > tpep_pickup_datetime
      UNION ALL SELECT 'restored', * FROM complete WHERE passenger_count >= 1)
GROUP BY ALL
