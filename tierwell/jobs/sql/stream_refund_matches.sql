SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       total_amount AS refunded_amount
FROM silver WHERE total_amount > 0
INTERSECT
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       -total_amount
FROM silver WHERE total_amount < 0
