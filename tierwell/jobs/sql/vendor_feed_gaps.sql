WITH neighbours AS (
    SELECT vendorid,
           lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime)
               AS gap_start,
           tpep_pickup_datetime AS gap_end
    FROM bronze WHERE vendorid IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') = period
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM neighbours WHERE gap_end > gap_start + INTERVAL 6 HOUR
