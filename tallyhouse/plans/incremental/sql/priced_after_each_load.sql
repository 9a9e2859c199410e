-- uses: orders_after_each_load
SELECT state_no, state_load, order_id, order_date, sales_channel, units_sold,
       units_sold * price AS revenue, units_sold * (price - cost) AS profit
FROM orders_after_each_load JOIN (
    SELECT DISTINCT state_no, item_type, unit_cost AS cost, unit_price AS price
    FROM orders_after_each_load
) USING (state_no, item_type)
