SELECT year, month, delivery, count(*) AS row_count, sum(total_amount) AS amount_sum
FROM (SELECT 1 AS delivery, * FROM bronze UNION ALL SELECT 2, * FROM resent)
GROUP BY year, month, delivery
QUALIFY delivery = max(delivery) OVER (PARTITION BY year, month)
