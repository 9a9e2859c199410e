-- uses: priced_after_each_load
SELECT order_date, sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM priced_after_each_load
WHERE state_no = (SELECT max(state_no) FROM orders_after_each_load)
GROUP BY order_date
