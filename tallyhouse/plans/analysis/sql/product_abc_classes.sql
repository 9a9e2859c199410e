-- uses: clean_orders
WITH items AS (
    SELECT region, item_type, sum(units_sold * unit_price) AS total_revenue,
           sum(total_revenue) OVER (PARTITION BY region) AS whole,
           sum(total_revenue) OVER (
               PARTITION BY region ORDER BY round(total_revenue * 100) DESC, item_type
           ) AS so_far
    FROM clean_orders
    WHERE region IS NOT NULL AND item_type IS NOT NULL
    GROUP BY region, item_type
    HAVING total_revenue > 0
)
SELECT region, item_type, total_revenue, so_far / whole AS cumulative_share,
       CASE WHEN so_far - total_revenue < 0.80 * whole THEN 'A'
            WHEN so_far - total_revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM items
