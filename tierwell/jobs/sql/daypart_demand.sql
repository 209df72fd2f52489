SELECT des_periodo, count(*) AS num_qtd_corridas, sum(total_amount) AS val_total_periodo
FROM silver GROUP BY ALL ORDER BY num_qtd_corridas DESC
