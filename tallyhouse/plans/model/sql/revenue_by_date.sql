-- uses: priced_rows
SELECT order_date, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
       row_number() OVER (ORDER BY order_date) AS sort_pos
FROM priced_rows
GROUP BY order_date
