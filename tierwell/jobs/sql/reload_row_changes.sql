SELECT * EXCLUDE (cbd_congestion_fee, dat_import, period, held_in),
       count(*) FILTER (held_in = 'trips') AS old_copies,
       count(*) FILTER (held_in = 'trips_resent') AS new_copies
FROM delivered WHERE period IN ('2023-01', '2023-05', '2023-06')
GROUP BY ALL HAVING old_copies <> new_copies
