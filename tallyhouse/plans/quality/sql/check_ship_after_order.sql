-- uses: orders_fact
SELECT id, source_order_id, order_date, ship_date FROM orders_fact WHERE ship_date < order_date
