-- uses: orders_fact, dim_country, dim_product, dim_order_priority
SELECT 'orders' AS relation, check_name, failures
FROM (
    SELECT (count(*) = 0)::BIGINT AS not_empty,
           count(*) - count(COLUMNS(* EXCLUDE n)) AS 'not_null_\0',
           count(DISTINCT id) FILTER (n > 1) AS unique_id,
           count(country) - count(*) FILTER (country IN (SELECT country FROM dim_country))
               AS relationship_country,
           count(order_priority) - count(*) FILTER (order_priority IN (FROM dim_order_priority))
               AS relationship_order_priority,
           count(product_id) - count(*) FILTER (product_id IN (SELECT item_type FROM dim_product))
               AS relationship_product_id,
           count(*) FILTER (units_sold <= 0) AS range_units_sold,
           count(*) FILTER (ship_date < order_date) AS ship_after_order,
           (count(DISTINCT source_order_id) <> (SELECT count(order_id) FROM clean_orders))::BIGINT
               AS complete
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM orders_fact)
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
