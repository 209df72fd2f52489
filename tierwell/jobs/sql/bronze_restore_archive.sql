WITH numbered AS (SELECT *, year::INT * 12 + month::INT AS number FROM bronze)
SELECT year, month,
       if(month = '05' OR number > (SELECT max(number) FROM numbered) - 12,
          'bronze', 'archive') AS stored_in,
       dat_import, count(*) AS row_count, sum(total_amount) AS amount_sum
FROM numbered GROUP BY year, month, number, dat_import
