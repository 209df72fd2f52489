WITH shipped AS (SELECT *, date_trunc('month', l_shipdate) AS period FROM lineitem)
SELECT year(period)::INT AS year, month(period)::INT AS month,
       if(period = (SELECT max(period) FROM shipped), TIMESTAMPTZ '2025-04-02 06:00:00+00',
          TIMESTAMPTZ '2025-04-01 06:00:00+00') AS dat_import,
       count(*) AS line_count, avg(l_extendedprice) AS mean_price,
       avg(trunc(l_quantity)) AS mean_quantity
FROM shipped
WHERE period IS NOT NULL AND l_extendedprice IS NOT NULL AND l_quantity >= 1
GROUP BY period
