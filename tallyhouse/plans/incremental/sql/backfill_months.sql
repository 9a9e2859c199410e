-- uses: clean_orders, final_orders
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (is_stored) AS rows_after,
       (sum(units_sold) FILTER (is_stored))::BIGINT AS units_after
FROM (
    SELECT *, true AS was_stored,
           (order_date BETWEEN '2023-10-01' AND '2023-12-31') IS NOT TRUE AS is_stored
    FROM clean_orders
    UNION ALL
    SELECT *, false, true FROM final_orders WHERE order_date BETWEEN '2023-10-01' AND '2023-12-31'
)
GROUP BY order_month
