-- uses: final_marts
SELECT mart, group_value, region, order_count, total_units, total_revenue, total_profit,
       avg_days_to_ship, profit_margin
FROM final_marts
