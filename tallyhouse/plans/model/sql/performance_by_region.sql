-- uses: placed_rows
SELECT region, country, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
       count(DISTINCT id) AS order_count,
       row_number() OVER (ORDER BY round(total_revenue * 100) DESC NULLS FIRST, region, country)
           AS sort_pos
FROM placed_rows
GROUP BY region, country
