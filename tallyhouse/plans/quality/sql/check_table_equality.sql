-- uses: clean_orders, final_orders
SELECT 'snapshot' AS side, * FROM (FROM clean_orders EXCEPT FROM final_orders)
UNION ALL
SELECT 'rebuilt', * FROM (FROM final_orders EXCEPT FROM clean_orders)
