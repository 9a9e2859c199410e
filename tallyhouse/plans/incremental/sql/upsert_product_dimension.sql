WITH listed AS (
    SELECT DISTINCT ON (item_type) *
    FROM stored_product
    ORDER BY unit_price DESC NULLS LAST, unit_cost DESC NULLS LAST
), delivered AS (
    SELECT DISTINCT ON (item_type) item_type, unit_cost, unit_price
    FROM raw_sales_deliveries
    WHERE order_date IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
    ORDER BY order_date DESC, loaded_at DESC, unit_price DESC, unit_cost DESC
)
SELECT item_type, coalesce(d.unit_cost, l.unit_cost) AS unit_cost,
       coalesce(d.unit_price, l.unit_price) AS unit_price,
       CASE WHEN l.item_type IS NULL THEN 'insert'
            WHEN d.item_type IS NULL OR (d.unit_cost = l.unit_cost AND d.unit_price = l.unit_price)
                THEN 'keep'
            ELSE 'update' END AS change_kind
FROM listed l FULL JOIN delivered d USING (item_type)
WHERE item_type IS NOT NULL
