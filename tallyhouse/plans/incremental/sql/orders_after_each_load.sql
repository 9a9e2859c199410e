-- uses: arrivals
SELECT state_no, state_load, arrivals.* EXCLUDE (load_no, step)
FROM (
    SELECT step, load_no AS state_load, row_number() OVER (ORDER BY step) AS state_no
    FROM arrivals
    GROUP BY step, load_no
) AS states JOIN arrivals ON arrivals.step <= states.step
QUALIFY 1 = row_number() OVER (
    PARTITION BY state_no, order_id
    ORDER BY order_date, region, country, item_type, sales_channel, order_priority,
             ship_date, units_sold, unit_price, unit_cost
)
