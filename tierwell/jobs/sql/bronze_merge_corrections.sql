WITH incoming AS (FROM resent WHERE period IN ('2023-01', '2023-05', '2023-06'))
SELECT * EXCLUDE (period) FROM incoming
UNION ALL
SELECT * EXCLUDE (period) FROM bronze ANTI JOIN incoming
  ON bronze.period = incoming.period
 AND bronze.vendorid IS NOT DISTINCT FROM incoming.vendorid
 AND bronze.tpep_pickup_datetime IS NOT DISTINCT FROM incoming.tpep_pickup_datetime
 AND bronze.tpep_dropoff_datetime IS NOT DISTINCT FROM incoming.tpep_dropoff_datetime
 AND bronze.pulocationid IS NOT DISTINCT FROM incoming.pulocationid
 AND bronze.dolocationid IS NOT DISTINCT FROM incoming.dolocationid
