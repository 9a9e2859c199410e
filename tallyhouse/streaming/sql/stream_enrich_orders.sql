SELECT *,
       (SELECT min(c.region) FROM stored_country c WHERE c.country = d.country) AS stored_region,
       (SELECT max(p.unit_price) FROM stored_product p WHERE p.item_type = d.item_type)
           AS list_price
FROM (SELECT DISTINCT * EXCLUDE (load_no, loaded_at) FROM raw_sales_deliveries) d
