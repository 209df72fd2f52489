WITH changes AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime,
                   tpep_dropoff_datetime::DATE::TIMESTAMP]) AS moment,
           unnest([1, -1, 0]) AS change
    FROM silver WHERE duration > 0 AND duration <= 24 * 3600
), levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS under_way
    FROM changes GROUP BY moment
)
SELECT moment::DATE AS service_date, under_way AS peak_trips, moment AS peak_at
FROM levels WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, moment) = 1
