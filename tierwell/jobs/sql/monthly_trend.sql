WITH months AS (
    SELECT year, month, count(*) AS trip_count, sum(total_amount) AS revenue
    FROM silver GROUP BY ALL
)
SELECT *, revenue / trip_count AS mean_amount,
       sum(revenue) OVER (PARTITION BY year ORDER BY month) AS year_to_date_revenue,
       revenue / (SELECT nullif(revenue, 0) FROM months
                  WHERE year * 12 + month = this.year * 12 + this.month - 1)
           AS previous_month_ratio,
       revenue / (SELECT nullif(revenue, 0) FROM months
                  WHERE year = this.year - 1 AND month = this.month) AS previous_year_ratio
FROM months AS this
