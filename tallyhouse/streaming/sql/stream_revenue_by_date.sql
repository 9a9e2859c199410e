-- uses: stream_dedup_earliest
SELECT order_date, count(*) AS order_count, sum(units_sold * unit_price) AS total_revenue,
       sum(units_sold * (unit_price - unit_cost)) AS total_profit
FROM stream_dedup_earliest
GROUP BY order_date
