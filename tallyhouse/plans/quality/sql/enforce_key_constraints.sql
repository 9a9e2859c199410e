-- uses: clean_orders
WITH places AS (
    SELECT country, region
    FROM clean_orders WHERE region IS NOT NULL
    GROUP BY country, region
    QUALIFY 1 = row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, region)
), products AS (
    SELECT item_type, unit_price, unit_cost
    FROM clean_orders
    GROUP BY item_type, unit_price, unit_cost
    QUALIFY 1 = row_number() OVER (
        PARTITION BY item_type ORDER BY count(*) DESC, unit_price, unit_cost
    )
), judged AS (
    SELECT order_id, country, item_type, places.region, products.unit_price, products.unit_cost,
           CASE WHEN places.region IS NULL THEN 'country'
                WHEN order_priority IS NULL THEN 'order_priority'
                WHEN item_type IS NULL THEN 'product'
           END AS missing_parent
    FROM clean_orders LEFT JOIN places USING (country) LEFT JOIN products USING (item_type)
)
SELECT * FROM judged WHERE missing_parent IS NULL
UNION ALL BY NAME
SELECT order_id, country, item_type, missing_parent FROM judged WHERE missing_parent IS NOT NULL
