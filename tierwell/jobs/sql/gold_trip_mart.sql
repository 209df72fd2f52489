SELECT year, month, vendorid, tpep_pickup_datetime, passenger_count, trip_distance, total_amount,
       duration AS duration_seconds,
       if(duration > 0, trip_distance * 3600 / duration, NULL) AS speed_mph, des_periodo,
       origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone
FROM silver
LEFT JOIN taxi_zones AS origin ON origin.location_id = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.location_id = dolocationid
