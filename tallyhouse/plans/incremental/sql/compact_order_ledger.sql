-- uses: merge_deliveries
SELECT * FROM merge_deliveries
