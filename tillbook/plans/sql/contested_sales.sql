-- This year's sales that reached the ledger, and whether each was contested.
SELECT principalid, count(opening.transaction_id) > 0 AS contested, coalesce(authamountgbp, 0) AS amount
FROM authorisations
JOIN ledger_events sale ON sale.external_ref = transactionid AND sale.event_type_id = 0
LEFT JOIN (FROM ledger_events WHERE event_type_id IN (11, 71)) opening ON opening.txn_first_id = sale.transaction_id
WHERE transactiontype = 1 AND starttime >= DATE '2024-01-01'
GROUP BY ALL
