-- uses: arrivals
SELECT * EXCLUDE step
FROM arrivals
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date, region, country, item_type, sales_channel, order_priority,
             ship_date, units_sold, unit_price, unit_cost, step
)
