SELECT tpep_pickup_datetime, hour(tpep_pickup_datetime)::INT AS num_horas,
       CASE WHEN num_horas < 12 THEN 'AM' WHEN num_horas < 24 THEN 'PM' END AS des_am_pm,
       CASE WHEN num_horas < 6 THEN 'Madrugada' WHEN num_horas < 12 THEN 'Manhã'
            WHEN num_horas < 18 THEN 'Tarde' WHEN num_horas < 24 THEN 'Noite' END AS des_periodo
FROM trips
