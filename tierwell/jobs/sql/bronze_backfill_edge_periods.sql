SELECT year, month, dat_import, count(*) AS row_count, sum(total_amount) AS amount_sum
FROM (FROM bronze WHERE period NOT IN ('2022-08', '2023-05', '2024-05')
      UNION ALL FROM resent WHERE period = '2023-05'
      UNION ALL SELECT * REPLACE (TIMESTAMPTZ '2025-04-02 06:00:00+00' AS dat_import)
                FROM retyped WHERE period = '2024-05')
GROUP BY ALL
