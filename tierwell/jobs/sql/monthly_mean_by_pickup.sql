WITH filed AS (
    SELECT year, month, count(*) AS trips, avg(total_amount) AS mean FROM silver GROUP BY ALL
), picked_up AS (
    SELECT year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month,
           count(*) AS trips, avg(total_amount) AS mean
    FROM silver GROUP BY ALL
)
SELECT year, month, coalesce(filed.trips, 0) AS filed_trips, filed.mean AS filed_mean_amount,
       coalesce(picked_up.trips, 0) AS picked_up_trips, picked_up.mean AS picked_up_mean_amount
FROM filed FULL JOIN picked_up USING (year, month)
