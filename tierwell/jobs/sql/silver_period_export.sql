SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
       year, month, dat_import
FROM silver WHERE period IN ('2022-05', '2023-01', '2023-06')
