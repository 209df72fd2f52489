SELECT 'gold_media_valor_total_mes' AS view_name, month AS bucket, NULL::VARCHAR AS des_am_pm,
       avg(total_amount) AS mean_value, dat_import
FROM reloaded_silver GROUP BY ALL
UNION ALL
SELECT 'gold_media_passageiros_hora', num_horas, des_am_pm, avg(passenger_count), dat_import
FROM reloaded_silver WHERE month = 5 GROUP BY ALL
