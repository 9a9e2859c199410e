-- uses: orders_fact, dim_product
SELECT *, units_sold * unit_price AS revenue, units_sold * (unit_price - unit_cost) AS profit
FROM orders_fact JOIN dim_product ON product_id = item_type
