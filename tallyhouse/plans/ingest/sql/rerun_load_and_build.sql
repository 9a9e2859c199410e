-- uses: load_raw_sales
WITH kept AS (
    SELECT DISTINCT ON (order_id) *
    FROM load_raw_sales
    ORDER BY order_date, region, country, item_type, sales_channel, order_priority,
             ship_date, units_sold, unit_price, unit_cost
), prices AS (
    SELECT DISTINCT item_type, unit_cost AS cost, unit_price AS price FROM kept
)
SELECT run_no, run_no * (SELECT count(*) FROM load_raw_sales) AS raw_rows,
       (SELECT count(*) FROM kept) AS order_rows, (SELECT count(*) FROM prices) AS product_rows,
       total_revenue, total_profit
FROM (VALUES (1), (2)) AS runs(run_no), (
    SELECT sum(units_sold * price) AS total_revenue,
           sum(units_sold * (price - cost)) AS total_profit
    FROM kept JOIN prices USING (item_type)
)
