SELECT DISTINCT * EXCLUDE (year, month, dat_import, period) FROM bronze
WHERE total_amount IS NOT NULL AND passenger_count >= 1
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
