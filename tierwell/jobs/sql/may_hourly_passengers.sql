SELECT des_am_pm, num_horas, avg(passenger_count) AS val_media_passageiros_hora
FROM silver WHERE month = 5 GROUP BY ALL ORDER BY num_horas
