-- uses: orders_after_each_load
WITH kept AS (
    SELECT state_no, state_load, order_id,
           struct_pack(*COLUMNS(* EXCLUDE (state_no, state_load))) AS now
    FROM orders_after_each_load
)
SELECT state_load AS load_no, order_id, if(was IS NULL, 'insert', 'update') AS change_kind,
       was.order_date AS old_order_date, now.order_date AS new_order_date,
       was.country AS old_country, now.country AS new_country,
       was.units_sold AS old_units, now.units_sold AS new_units
FROM (SELECT *, lag(now) OVER (PARTITION BY order_id ORDER BY state_no) AS was FROM kept)
WHERE state_load IS NOT NULL AND now IS DISTINCT FROM was
