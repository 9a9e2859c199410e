-- uses: merge_deliveries
SELECT * EXCLUDE load_no FROM merge_deliveries
