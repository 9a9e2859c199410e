-- uses: product_price_history
SELECT o.item_type, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       count(*) - count(valid_from) AS unlisted_orders,
       sum(units_sold * o.unit_price) AS paid_revenue,
       sum(units_sold * p.unit_price) AS list_revenue
FROM clean_orders o LEFT JOIN product_price_history p
    ON o.item_type = p.item_type
   AND order_date >= valid_from AND order_date < coalesce(valid_to, 'infinity')
WHERE o.item_type IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
