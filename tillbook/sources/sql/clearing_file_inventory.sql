-- The records and the range of settlement dates of each clearing file.
-- uses: load_clearing_files
SELECT path, min(settlement_date) AS min_date, max(settlement_date) AS max_date, count(*) AS record_count
FROM load_clearing_files
GROUP BY path
