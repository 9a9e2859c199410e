-- uses: priced_rows
SELECT (row_number() OVER (ORDER BY round(sum(revenue) * 100) DESC, country))::INT AS rank_no,
       country, sum(revenue) AS total_revenue
FROM priced_rows
WHERE country IS NOT NULL AND revenue IS NOT NULL
GROUP BY country
QUALIFY rank_no <= 5
