-- uses: priced_rows
SELECT item_type, sum(units_sold)::BIGINT AS total_units, sum(revenue) AS total_revenue,
       sum(profit) AS total_profit,
       total_profit / nullif(total_revenue, 0) * 100 AS profit_margin,
       row_number() OVER (ORDER BY round(total_profit * 100) DESC NULLS FIRST, item_type)
           AS sort_pos
FROM priced_rows
GROUP BY item_type
