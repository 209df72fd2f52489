SELECT year, month, dat_import, count(*) AS trip_count, sum(total_amount) AS revenue,
       held_in = 'trips_resent' AS was_behind
FROM reloaded_silver GROUP BY ALL
