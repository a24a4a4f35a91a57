-- The repeated values and the nulls of the source tables' key columns.
WITH keys (table_name, column_name, key_value) AS (
    SELECT 'postings', 'datalakeid', datalakeid::VARCHAR FROM postings
    UNION ALL SELECT 'authorisations', 'principalid', principalid::VARCHAR FROM authorisations
    UNION ALL SELECT 'authorisations', 'transactionid', transactionid FROM authorisations
    UNION ALL SELECT 'captures', 'transactioncaptureid', transactioncaptureid::VARCHAR FROM captures
    UNION ALL SELECT 'ledger_events', 'transaction_id', transaction_id::VARCHAR FROM ledger_events
    UNION ALL SELECT 'ledger_events', 'external_ref', external_ref FROM ledger_events
)
SELECT table_name, column_name, if(key_value IS NULL, 'not_null', 'unique') AS test, key_value, count(*) AS row_count
FROM keys
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
