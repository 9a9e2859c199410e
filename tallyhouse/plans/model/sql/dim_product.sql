-- uses: clean_orders
SELECT item_type, unit_cost, unit_price FROM clean_orders GROUP BY ALL
