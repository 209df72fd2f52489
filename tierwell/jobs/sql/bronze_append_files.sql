SELECT year, month, dat_import, count(*) AS row_count, sum(total_amount) AS amount_sum
FROM (FROM bronze
      UNION ALL
      SELECT * REPLACE (TIMESTAMPTZ '2025-04-02 06:00:00+00' AS dat_import) FROM retyped
      UNION ALL
      SELECT * REPLACE (TIMESTAMPTZ '2025-04-03 06:00:00+00' AS dat_import) FROM resent
      WHERE period = '2023-05')
GROUP BY ALL
