-- uses: priced_rows
SELECT source_order_id AS order_id, order_date, country, item_type, units_sold, unit_cost,
       unit_price, revenue, profit
FROM priced_rows
WHERE order_date BETWEEN '2021-01-01' AND '2023-06-30'
  AND country IN ('Gorvivane', 'Quilararoq, Upper', 'Murvilorn')
  AND item_type IN ('Jorvulorn Grain', 'Jorvulorn Lamp', 'Jorvulorn Kettle')
