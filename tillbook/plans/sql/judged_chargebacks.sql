-- Every sale with its chargeback stages, its customer and its status.
WITH staged AS (
    SELECT
        s.transaction_id AS sale_id, c.transaction_id AS chargeback_id, r.transaction_id AS representment_id,
        c2.transaction_id AS second_chargeback_id, v.transaction_id AS reversal_id, a.principalid,
        s.source_ref AS mid, coalesce(s.amount_minor_units, 0) * 0.01 AS sale_amount, s.transaction_time AS sale_time,
        c.external_ref AS chargeback_reference, c.transaction_time AS chargeback_time,
        r.transaction_time AS representment_time, c2.transaction_time AS second_chargeback_time,
        v.transaction_time AS reversal_time, a.cust_email,
        s.description AS sale_note, c.description AS chargeback_note, r.description AS answer,
        c2.description AS second_chargeback_note, v.description AS reversal_note,
        second_chargeback_time::DATE - representment_time::DATE AS second_days,
        CASE WHEN second_chargeback_id IS NOT NULL
            THEN coalesce(reversal_time::DATE - second_chargeback_time::DATE, 0) END
            AS reversal_days,
        DATE '2024-05-20' - chargeback_time::DATE AS first_age,
        DATE '2024-05-20' - representment_time::DATE AS answer_age,
        DATE '2024-05-20' - second_chargeback_time::DATE AS second_age
    FROM (FROM ledger_events WHERE event_type_id = 0) s
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 11) c ON c.txn_first_id = s.transaction_id
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 13) r ON r.txn_first_id = s.transaction_id
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 61) c2 ON c2.txn_first_id = s.transaction_id
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 12) v ON v.txn_first_id = s.transaction_id
    LEFT JOIN authorisations a ON a.transactionid = s.external_ref
)
SELECT *, CASE
    WHEN second_days BETWEEN 1 AND 45 AND reversal_days BETWEEN 1 AND 30
        OR second_days IS NULL AND answer_age > 45 THEN 'Won'
    WHEN second_days >= 1 AND reversal_days = 0 AND second_age > 30
        OR answer IS NULL AND first_age > 45 THEN 'Lost'
    WHEN second_days BETWEEN 1 AND 45 AND reversal_days = 0 AND second_age < 30
        OR second_days IS NULL AND answer_age <= 45
        OR answer IS NULL AND first_age <= 45 THEN 'Pending'
END AS status
FROM staged
