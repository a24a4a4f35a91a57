-- The row counts of the nightly outputs.
-- uses: financial_report_records, combined_revenue_report, primary_managers_by_business
-- uses: interchange_reconciliation_grouped, pricing_profitability, chargeback_status_report
-- uses: direct_daily_transactions, mastercard_quarterly_summary, visa_quarterly_summary
SELECT 'financial_report_records' AS output_name, count(*) AS row_count FROM financial_report_records
UNION ALL SELECT 'combined_revenue_report', count(*) FROM combined_revenue_report
UNION ALL SELECT 'primary_managers_by_business', count(*) FROM primary_managers_by_business
UNION ALL SELECT 'interchange_reconciliation_grouped', count(*) FROM interchange_reconciliation_grouped
UNION ALL SELECT 'pricing_profitability', count(*) FROM pricing_profitability
UNION ALL SELECT 'chargeback_status_report', count(*) FROM chargeback_status_report
UNION ALL SELECT 'direct_daily_transactions', count(*) FROM direct_daily_transactions
UNION ALL SELECT 'mastercard_quarterly_summary', count(*) FROM mastercard_quarterly_summary
UNION ALL SELECT 'visa_quarterly_summary', count(*) FROM visa_quarterly_summary
