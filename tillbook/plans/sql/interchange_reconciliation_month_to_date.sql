-- This month's rows of the grouped reconciliation.
-- uses: interchange_reconciliation_grouped
SELECT * FROM interchange_reconciliation_grouped WHERE posted_on BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
