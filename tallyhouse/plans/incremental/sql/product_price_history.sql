-- uses: clean_orders
WITH used AS (
    FROM clean_orders
    WHERE COLUMNS(['item_type', 'order_date', 'unit_price', 'unit_cost']) IS NOT NULL
), days AS (
    SELECT DISTINCT ON (item_type, order_date)
           item_type, order_date, [unit_price, unit_cost] AS pair
    FROM used
    GROUP BY item_type, order_date, pair
    ORDER BY count(*) DESC, pair
), starts AS (
    SELECT item_type, order_date AS valid_from, pair
    FROM days
    QUALIFY pair IS DISTINCT FROM lag(pair) OVER (PARTITION BY item_type ORDER BY order_date)
)
SELECT starts.item_type, valid_from,
       lead(valid_from) OVER (PARTITION BY starts.item_type ORDER BY valid_from) AS valid_to,
       pair[1] AS unit_price, pair[2] AS unit_cost, count(*) AS order_count,
       count(*) FILTER ([used.unit_price, used.unit_cost] <> pair) AS off_price_orders
FROM used ASOF JOIN starts ON used.item_type = starts.item_type AND order_date >= valid_from
GROUP BY starts.item_type, valid_from, pair
