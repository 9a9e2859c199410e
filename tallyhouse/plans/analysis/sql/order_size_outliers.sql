-- uses: clean_orders
SELECT order_id, item_type, units_sold, q1, q3, if(units_sold > q3, 'high', 'low') AS side
FROM clean_orders JOIN (
    SELECT item_type, list(units_sold ORDER BY units_sold)[(count(units_sold) + 3) // 4] AS q1,
           list(units_sold ORDER BY units_sold)[(3 * count(units_sold) + 3) // 4] AS q3
    FROM clean_orders
    GROUP BY item_type
) USING (item_type)
WHERE units_sold NOT BETWEEN q1 - 3 * (q3::HUGEINT - q1) AND q3 + 3 * (q3::HUGEINT - q1)
