-- uses: orders_fact, dim_region, dim_order_priority
WITH key_values AS (
    SELECT 'region' AS relation, 'region' AS column_name, region AS cell FROM dim_region
    UNION ALL SELECT 'country', 'country', country FROM stored_country
    UNION ALL SELECT 'product', 'item_type', item_type FROM stored_product
    UNION ALL SELECT 'order_priority', 'order_priority', order_priority FROM dim_order_priority
    UNION ALL SELECT 'orders', 'id', id FROM orders_fact
), pointers AS (
    SELECT 'country' AS relation, 'region' AS column_name, 'region' AS parent, region AS cell
    FROM stored_country
    UNION ALL SELECT 'orders', 'country', 'country', country FROM orders_fact
    UNION ALL SELECT 'orders', 'order_priority', 'order_priority', order_priority FROM orders_fact
    UNION ALL SELECT 'orders', 'product_id', 'product', product_id FROM orders_fact
)
SELECT relation, column_name, 'primary_key' AS constraint_kind,
       count(*) FILTER (cell IS NULL OR n > 1) AS failures
FROM (SELECT *, count(*) OVER (PARTITION BY relation, cell) AS n FROM key_values)
GROUP BY ALL
UNION ALL
SELECT relation, column_name, 'not_null', count(*) - count(cell) FROM pointers GROUP BY ALL
UNION ALL
SELECT relation, column_name, 'foreign_key',
       count(cell) FILTER (NOT EXISTS (
           FROM key_values k WHERE k.relation = pointers.parent AND k.cell = pointers.cell
       ))
FROM pointers
GROUP BY relation, column_name
