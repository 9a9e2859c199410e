-- uses: priced_rows
SELECT *, mart_revenue / nullif(own_revenue, 0) AS inflation
FROM (
    SELECT item_type, count(DISTINCT [unit_cost, unit_price]) AS price_pairs,
           count(*) AS order_count, sum(units_sold * unit_price) AS own_revenue
    FROM clean_orders
    GROUP BY item_type
) JOIN (
    SELECT item_type, sum(revenue) AS mart_revenue FROM priced_rows GROUP BY item_type
) USING (item_type)
WHERE price_pairs > 1
