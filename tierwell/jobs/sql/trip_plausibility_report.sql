WITH checked AS (
    SELECT year, month, total_amount,
           total_amount <= 0 AS non_positive_amount,
           duration <= 0 AS not_after_pickup,
           duration > 12 * 3600 AS over_12_hours,
           NOT coalesce(trip_distance > 0 AND trip_distance <= 500, false) AS bad_distance,
           origin.borough IS NULL OR destination.borough IS NULL AS unknown_zone
    FROM silver
    LEFT JOIN taxi_zones AS origin ON origin.location_id = pulocationid
    LEFT JOIN taxi_zones AS destination ON destination.location_id = dolocationid
)
SELECT year, month, rule_name, count(*) FILTER (met) AS flagged,
       avg(total_amount) FILTER (NOT met) AS mean_amount_without
FROM checked UNPIVOT (met FOR rule_name IN (COLUMNS(* EXCLUDE (year, month, total_amount))))
GROUP BY ALL
