WITH numbered AS (
    SELECT year, month, total_amount,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            period, abs(total_amount)) AS trip,
           row_number() OVER (PARTITION BY trip, total_amount) AS copy
    FROM silver
), paired AS (
    SELECT *, count(*) OVER (PARTITION BY trip, copy) = 2 AS cancelled FROM numbered
)
SELECT year, month, count(*) AS trip_count,
       count(*) FILTER (cancelled AND total_amount < 0) AS cancelled_pairs,
       count(*) FILTER (NOT cancelled AND total_amount < 0) AS unmatched_refunds,
       count(*) FILTER (NOT cancelled AND total_amount >= 0) AS net_trips,
       avg(total_amount) FILTER (NOT cancelled AND total_amount >= 0) AS net_mean_amount
FROM paired GROUP BY ALL
