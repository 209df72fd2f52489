WITH received AS (
    SELECT year::INT AS year, month::INT AS month, count(*) AS bronze_rows,
           count(*) - count(total_amount) AS null_amount,
           count(*) FILTER (coalesce(passenger_count, 0) < 1) AS no_passengers,
           count(*) - count(tpep_pickup_datetime) AS null_pickup,
           count(*) - count(tpep_dropoff_datetime) AS null_dropoff,
           sum(total_amount) AS bronze_amount
    FROM bronze GROUP BY ALL
), kept AS (
    SELECT year, month, count(*) AS kept_rows, sum(total_amount) AS silver_amount
    FROM silver GROUP BY ALL
)
SELECT year, month, bronze_rows, coalesce(kept_rows, 0) AS silver_rows,
       bronze_rows - silver_rows AS rejected_rows,
       null_amount, no_passengers, null_pickup, null_dropoff, bronze_amount, silver_amount
FROM received LEFT JOIN kept USING (year, month)
