WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, struct_pack(*COLUMNS(* EXCLUDE order_id))::VARCHAR AS content
    FROM raw_sales_data
    WHERE COLUMNS(['order_id', 'order_date', 'item_type', 'units_sold']) IS NOT NULL
), links AS (
    SELECT a.order_id, b.order_id AS other
    FROM contents a JOIN contents b ON a.content = b.content AND a.order_id <> b.order_id
), reach AS (
    FROM links
    UNION
    SELECT reach.order_id, links.other FROM reach JOIN links ON reach.other = links.order_id
)
SELECT order_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY order_id
