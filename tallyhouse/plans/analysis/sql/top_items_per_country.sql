-- uses: clean_orders
WITH items AS (
    SELECT country, year(order_date)::INT AS order_year, item_type,
           sum(units_sold * (unit_price - unit_cost)) AS total_profit,
           sum(units_sold)::BIGINT AS total_units
    FROM clean_orders
    WHERE COLUMNS('country|item_type|order_date|unit.*') IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year, (row_number() OVER chart)::INT AS rank_no, item_type, total_profit,
       total_units
FROM items
WINDOW chart AS (
    PARTITION BY country, order_year ORDER BY round(total_profit * 100) DESC, item_type
)
QUALIFY rank_no <= 3
