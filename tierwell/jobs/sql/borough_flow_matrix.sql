WITH flows AS (
    SELECT coalesce(origin.borough, 'Unknown') AS pickup_borough,
           coalesce(destination.borough, 'Unknown') AS dropoff_borough,
           count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
           round(sum(total_amount), 2) AS revenue,
           count(*) FILTER ('airport' IN (origin.service_zone, destination.service_zone))
               AS airport_trips
    FROM silver
    LEFT JOIN taxi_zones AS origin ON origin.location_id = pulocationid
    LEFT JOIN taxi_zones AS destination ON destination.location_id = dolocationid
    GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough) AS origin_share
FROM flows
