-- uses: clean_orders
SELECT country, region FROM clean_orders GROUP BY ALL
