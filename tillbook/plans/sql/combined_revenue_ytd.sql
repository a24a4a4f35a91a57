-- This year's rows of the revenue report.
-- uses: combined_revenue_report
SELECT * FROM combined_revenue_report WHERE period_start >= DATE '2024-01-01'
