-- uses: priced_rows
SELECT sum(revenue) AS total_revenue, count(DISTINCT id) AS order_count,
       total_revenue / order_count AS avg_order_value
FROM priced_rows
