-- uses: placed_rows
WITH levels AS (
    SELECT CASE grouping(region, country)
               WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'world'
           END AS geo_level,
           region, country, sum(revenue) AS total_revenue
    FROM placed_rows
    GROUP BY ROLLUP (region, country)
)
SELECT child.*, child.total_revenue / nullif(parent.total_revenue, 0) AS parent_share
FROM levels child LEFT JOIN levels parent
    ON (child.geo_level = 'region' AND parent.geo_level = 'world')
    OR (child.geo_level = 'country' AND parent.geo_level = 'region'
        AND child.region = parent.region)
