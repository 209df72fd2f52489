WITH ends AS (
    SELECT pulocationid AS location_id, num_horas, true AS is_pickup FROM silver
    UNION ALL SELECT dolocationid, hour(tpep_dropoff_datetime)::INT, false FROM silver
)
SELECT location_id, num_horas, count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs, dropoffs - pickups AS net_inflow
FROM ends WHERE location_id IS NOT NULL GROUP BY location_id, num_horas
