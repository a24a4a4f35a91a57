-- The last 90 days' rows of the grouped reconciliation.
-- uses: interchange_reconciliation_grouped
SELECT * FROM interchange_reconciliation_grouped WHERE posted_on >= DATE '2024-02-20'
