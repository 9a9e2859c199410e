SELECT unnest([
    {column_name: 'region', kind: 'text', cell: region},
    {column_name: 'country', kind: 'text', cell: country},
    {column_name: 'item_type', kind: 'text', cell: item_type},
    {column_name: 'sales_channel', kind: 'text', cell: sales_channel},
    {column_name: 'order_priority', kind: 'text', cell: order_priority},
    {column_name: 'order_date', kind: 'date', cell: order_date::VARCHAR},
    {column_name: 'order_id', kind: 'number', cell: order_id::VARCHAR},
    {column_name: 'ship_date', kind: 'date', cell: ship_date::VARCHAR},
    {column_name: 'units_sold', kind: 'number', cell: units_sold::VARCHAR},
    {column_name: 'unit_price', kind: 'number', cell: unit_price::VARCHAR},
    {column_name: 'unit_cost', kind: 'number', cell: unit_cost::VARCHAR}
], recursive := true)
FROM raw_sales_data
