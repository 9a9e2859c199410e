-- uses: clean_orders
SELECT order_priority FROM clean_orders GROUP BY ALL
