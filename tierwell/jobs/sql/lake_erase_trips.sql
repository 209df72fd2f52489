WITH stages AS (
    SELECT 'erased' AS stage, * FROM delivered WHERE held_in = 'trips'
    UNION ALL SELECT 'reloaded', * FROM delivered
    WHERE held_in = if(period IN ('2023-01', '2023-05', '2023-06'), 'trips_resent', 'trips')
), remaining AS (
    SELECT *, total_amount IS NOT NULL AND passenger_count >= 1
              AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AS is_valid
    FROM stages
    WHERE (vendorid = 1 AND tpep_pickup_datetime::DATE BETWEEN '2023-01-01' AND '2023-03-31')
          IS NOT TRUE
)
SELECT stage, year::INT AS year, month::INT AS month, dat_import, count(*) AS bronze_rows,
       count(*) FILTER (is_valid) AS silver_rows,
       round(sum(if(is_valid, total_amount, 0)), 2) AS revenue
FROM remaining GROUP BY ALL
