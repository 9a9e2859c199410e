-- uses: priced_rows
SELECT filter_id, id, country, revenue
FROM priced_rows, dashboard_filters
WHERE (date_from IS NULL OR order_date >= date_from) AND (date_to IS NULL OR order_date <= date_to)
  AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
  AND (coalesce(len(item_types), 0) = 0 OR list_contains(item_types, item_type))
