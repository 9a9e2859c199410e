-- uses: clean_orders
WITH years AS (
    SELECT item_type, year(order_date)::INT AS order_year, sum(units_sold)::BIGINT AS units,
           sum(units_sold * unit_price) AS revenue
    FROM clean_orders
    WHERE unit_price IS NOT NULL AND units_sold > 0
    GROUP BY ALL
)
SELECT y.item_type, y.order_year, p.units AS prior_units, y.units AS total_units,
       p.revenue AS prior_revenue, y.units * p.revenue / p.units AS revenue_at_prior_price,
       y.revenue AS total_revenue
FROM years y JOIN years p ON p.item_type = y.item_type AND p.order_year = y.order_year - 1
