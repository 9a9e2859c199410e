-- uses: orders_after_each_load
WITH RECURSIVE states AS (
    SELECT *, state_no = min(state_no) OVER (PARTITION BY order_id) AS is_new
    FROM orders_after_each_load
), marks AS (
    SELECT 1::BIGINT AS state_no, NULL::DATE AS mark
    UNION ALL
    SELECT state_no + 1, greatest(mark, max(order_date) FILTER (mark IS NOT NULL OR is_new))
    FROM marks JOIN states USING (state_no)
    GROUP BY state_no, mark
)
SELECT md5(coalesce(order_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(order_date::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS id,
       order_id AS source_order_id, country,
       CASE sales_channel WHEN 'Online' THEN true WHEN 'Offline' THEN false END AS is_online,
       order_priority, item_type AS product_id, units_sold, order_date, ship_date,
       state_load AS load_no
FROM states JOIN marks USING (state_no)
WHERE if(mark IS NULL, is_new, order_date > mark)
