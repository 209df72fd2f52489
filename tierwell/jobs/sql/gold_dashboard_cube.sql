SELECT concat_ws(',', if(grouping(year) = 0, 'year', NULL), if(grouping(month) = 0, 'month', NULL),
                 if(grouping(des_periodo) = 0, 'des_periodo', NULL),
                 if(grouping(vendorid) = 0, 'vendorid', NULL)) AS grouped_by,
       year, month, des_periodo, vendorid, count(*) AS trip_count,
       round(sum(total_amount), 2) AS revenue, revenue / trip_count AS mean_amount,
       avg(passenger_count) AS mean_passengers
FROM silver GROUP BY CUBE (year, month, des_periodo, vendorid) HAVING trip_count > 0
