-- Each charged-back sale with its latest case event.
SELECT
    e.txn_first_id AS sale_id, s.source_ref AS mid, s.amount_minor_units AS sale_minor_units,
    count(*) AS event_count,
    min(e.transaction_time) FILTER (e.event_type_id = 11) AS opened_at,
    last(e.event_type_id ORDER BY e.transaction_time, e.transaction_id) AS last_event_type,
    max(e.transaction_time) AS last_event_time
FROM ledger_events e
LEFT JOIN (FROM ledger_events WHERE event_type_id = 0) s ON s.transaction_id = e.txn_first_id
WHERE e.event_type_id IN (11, 12, 13, 61) AND e.txn_first_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(e.event_type_id = 11)
