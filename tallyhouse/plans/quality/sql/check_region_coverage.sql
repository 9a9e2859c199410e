-- uses: dim_country
SELECT region, count(country) FILTER (region IS NOT NULL) AS normalized_count,
       count(region) FILTER (
           country IN (SELECT country FROM clean_orders WHERE item_type IS NOT NULL)
       ) AS analytics_count,
       bool_or(region IS NULL OR country IS NULL) AS lacks_country,
       analytics_count NOT IN (0, normalized_count) AS counts_differ
FROM dim_country
GROUP BY region
