WITH unknown AS (
    SELECT country, count(*) AS row_count, lower(trim(nfc_normalize(country), ' ')) AS a
    FROM raw_sales_data ANTI JOIN stored_country USING (country)
    WHERE country IS NOT NULL
    GROUP BY country
), distances AS (
    -- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per character.
    SELECT unknown.country, known.country AS matched_country,
           lower(trim(nfc_normalize(known.country), ' ')) AS b,
           array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(a, alphabet, bytes), translate(b, alphabet, bytes)) AS edits
    FROM unknown, stored_country AS known
)
SELECT DISTINCT ON (country) country, row_count, matched_country, edits::INT AS edit_distance
FROM unknown LEFT JOIN (FROM distances WHERE edits <= 2) USING (country)
ORDER BY edit_distance, matched_country
