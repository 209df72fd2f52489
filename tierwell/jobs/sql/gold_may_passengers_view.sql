SELECT num_horas, des_am_pm, avg(passenger_count) AS val_media_passageiros_hora, dat_import
FROM reloaded_silver WHERE month = 5 GROUP BY ALL ORDER BY num_horas
