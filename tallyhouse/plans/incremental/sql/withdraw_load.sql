-- uses: arrivals, merge_deliveries
SELECT * EXCLUDE step,
       EXISTS (
           FROM merge_deliveries AS earlier
           WHERE earlier.load_no = 7 AND earlier.order_id IS NOT DISTINCT FROM arrivals.order_id
       ) AS restored
FROM arrivals
WHERE load_no IS DISTINCT FROM 7
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date, region, country, item_type, sales_channel, order_priority,
             ship_date, units_sold, unit_price, unit_cost, step
)
