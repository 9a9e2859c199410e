-- uses: clean_orders, final_orders
SELECT order_id, order_date,
       CASE WHEN order_date IS NULL THEN 'undated'
            WHEN order_date = mark THEN 'same_day'
            ELSE 'late' END AS reason,
       (SELECT count(order_id) FROM final_orders) AS raw_count,
       (SELECT count(order_id) FROM final_orders) - count(*) OVER () AS normalized_count
FROM (SELECT max(order_date) AS mark FROM clean_orders),
     final_orders ANTI JOIN clean_orders USING (order_id)
WHERE order_id IS NOT NULL AND mark IS NOT NULL AND (order_date > mark) IS NOT TRUE
