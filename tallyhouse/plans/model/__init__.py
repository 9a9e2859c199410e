"""Transform the raw table into clean orders, dimensions, the orders fact table and the marts."""
