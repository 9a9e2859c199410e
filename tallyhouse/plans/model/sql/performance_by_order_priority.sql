-- uses: priced_rows
SELECT order_priority, avg(ship_date - order_date) AS avg_days_to_ship,
       count(DISTINCT id) AS order_count, sum(revenue) AS total_revenue,
       sum(profit) AS total_profit,
       row_number() OVER (ORDER BY avg_days_to_ship, order_priority) AS sort_pos
FROM priced_rows
GROUP BY order_priority
