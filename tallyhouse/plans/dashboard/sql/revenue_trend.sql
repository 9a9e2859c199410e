-- uses: revenue_by_date
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM revenue_by_date
), series AS (
    SELECT order_date, coalesce(total_revenue, 0) AS total_revenue
    FROM calendar LEFT JOIN revenue_by_date USING (order_date)
)
SELECT *, avg(total_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS avg_7d,
       avg(total_revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS avg_28d,
       sum(total_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS year_to_date
FROM series
