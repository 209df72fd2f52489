SELECT month AS des_mes, avg(total_amount) AS val_media_total_mes, dat_import
FROM reloaded_silver GROUP BY ALL ORDER BY des_mes
