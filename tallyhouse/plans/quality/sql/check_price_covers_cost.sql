-- uses: clean_orders
SELECT item_type, unit_price, unit_cost, count(*) AS order_count
FROM clean_orders
WHERE unit_price < unit_cost
GROUP BY ALL
