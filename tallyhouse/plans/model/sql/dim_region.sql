-- uses: clean_orders
SELECT region FROM clean_orders GROUP BY ALL
