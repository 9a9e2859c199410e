WITH versions AS (
    SELECT *, row_number() OVER by_precedence > 1 AS dropped,
           first_value(order_date) OVER by_precedence AS kept_date
    FROM (SELECT *, count(*) AS n FROM raw_sales_data GROUP BY ALL)
    WINDOW by_precedence AS (
        PARTITION BY order_id
        ORDER BY order_date, region, country, item_type, sales_channel, order_priority,
                 ship_date, units_sold, unit_price, unit_cost
    )
)
SELECT order_id, kept_date, sum(n)::BIGINT AS raw_rows, raw_rows - count(*) AS copies,
       count(*) FILTER (order_date IS NOT DISTINCT FROM kept_date) - 1 AS same_day_versions,
       count(*) FILTER (order_date IS DISTINCT FROM kept_date) AS other_day_versions,
       coalesce(sum(units_sold * unit_price) FILTER (dropped), 0) AS dropped_revenue
FROM versions
GROUP BY order_id, kept_date
HAVING raw_rows > 1
