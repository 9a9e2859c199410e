-- uses: clean_orders
WITH months AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
           sum(units_sold * unit_price) AS total_revenue
    FROM clean_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.total_revenue / nullif(a.total_revenue, 0) AS month_ratio,
       m.total_revenue / nullif(b.total_revenue, 0) AS year_ratio
FROM months m
LEFT JOIN months a
    ON a.country IS NOT DISTINCT FROM m.country AND a.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months b
    ON b.country IS NOT DISTINCT FROM m.country AND b.order_month = m.order_month - INTERVAL 1 YEAR
