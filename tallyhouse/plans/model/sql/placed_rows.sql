-- uses: priced_rows, dim_country
SELECT * FROM priced_rows JOIN dim_country USING (country) WHERE region IS NOT NULL
