-- uses: dim_region, dim_country, dim_product, dim_order_priority
SELECT 'region' AS relation, check_name, failures
FROM (
    SELECT (count(*) = 0)::BIGINT AS not_empty,
           count(*) - count(region) AS not_null_region,
           count(DISTINCT region) FILTER (n > 1) AS unique_region,
           count(DISTINCT [region]) FILTER (n > 1) AS unique_combination,
           count(*) FILTER (region IS NULL
                            OR region IN (SELECT region FROM dim_country WHERE country IS NULL))
               AS has_countries
    FROM (SELECT *, count(*) OVER (PARTITION BY region) AS n FROM dim_region)
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'country', check_name, failures
FROM (
    SELECT (count(*) = 0)::BIGINT AS not_empty,
           count(*) - count(country) AS not_null_country,
           count(*) - count(region) AS not_null_region,
           count(DISTINCT country) FILTER (n > 1) AS unique_country,
           count(region) - count(*) FILTER (region IN (FROM dim_region)) AS relationship_region
    FROM (SELECT *, count(*) OVER (PARTITION BY country) AS n FROM dim_country)
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product', check_name, failures
FROM (
    SELECT (count(*) = 0)::BIGINT AS not_empty,
           count(*) - count(item_type) AS not_null_item_type,
           count(*) - count(unit_cost) AS not_null_unit_cost,
           count(*) - count(unit_price) AS not_null_unit_price,
           count(DISTINCT item_type) FILTER (n > 1) AS unique_item_type,
           count(*) FILTER (unit_cost < 0) AS range_unit_cost,
           count(*) FILTER (unit_price < 0) AS range_unit_price,
           count(*) FILTER (unit_price < unit_cost) AS price_covers_cost
    FROM (SELECT *, count(*) OVER (PARTITION BY item_type) AS n FROM dim_product)
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_priority', check_name, failures
FROM (
    SELECT (count(*) = 0)::BIGINT AS not_empty,
           count(*) - count(order_priority) AS not_null_order_priority,
           count(DISTINCT order_priority) FILTER (n > 1) AS unique_order_priority,
           count(*) FILTER (order_priority NOT IN ('H', 'M', 'L', 'C')) AS accepted_order_priority
    FROM (SELECT *, count(*) OVER (PARTITION BY order_priority) AS n FROM dim_order_priority)
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
