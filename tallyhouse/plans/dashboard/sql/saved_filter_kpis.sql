-- uses: filtered_rows
SELECT filter_id, sum(revenue) AS total_revenue, count(DISTINCT id) AS order_count,
       total_revenue / order_count AS avg_order_value
FROM dashboard_filters LEFT JOIN filtered_rows USING (filter_id)
GROUP BY filter_id
