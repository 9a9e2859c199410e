-- uses: filtered_rows
SELECT filter_id, (row_number() OVER chart)::INT AS rank_no, country, sum(revenue) AS total_revenue
FROM filtered_rows
WHERE country IS NOT NULL AND revenue IS NOT NULL
GROUP BY filter_id, country
WINDOW chart AS (PARTITION BY filter_id ORDER BY round(sum(revenue) * 100) DESC, country)
QUALIFY rank_no <= 5
