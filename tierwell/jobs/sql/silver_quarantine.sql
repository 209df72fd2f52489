SELECT * EXCLUDE (period),
       concat_ws(',', if(total_amount IS NULL, 'null_amount', NULL),
                 if(passenger_count >= 1, NULL, 'no_passengers'),
                 if(tpep_pickup_datetime IS NULL, 'null_pickup', NULL),
                 if(tpep_dropoff_datetime IS NULL, 'null_dropoff', NULL)) AS reasons
FROM bronze WHERE reasons <> ''
