SELECT 'bronze_taxi' AS object_name, 'table' AS object_type, 22 AS column_count,
       count(*) AS row_count
FROM bronze
UNION ALL SELECT 'silver_taxi', 'table', 8, count(*) FROM silver
UNION ALL SELECT 'gold_media_valor_total_mes', 'view', 3, count(DISTINCT month) FROM silver
UNION ALL SELECT 'gold_media_passageiros_hora', 'view', 4, count(DISTINCT num_horas)
          FROM silver WHERE month = 5
