SELECT year, month, des_periodo,
       row_number() OVER (PARTITION BY year, month, des_periodo
                          ORDER BY count(*) DESC, pulocationid)::INT AS zone_rank,
       pulocationid, zone_name, count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
FROM silver LEFT JOIN taxi_zones ON location_id = pulocationid
WHERE pulocationid IS NOT NULL
GROUP BY year, month, des_periodo, pulocationid, zone_name
QUALIFY zone_rank <= 10
