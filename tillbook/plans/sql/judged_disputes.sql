-- Every disputed sale that has a listed reason, with its stages and its status under both sets of rules.
-- uses: lookup_rows
WITH staged AS (
    SELECT
        s.transaction_id AS sale_id, d.transaction_id AS dispute_id, r.transaction_id AS response_id,
        p.transaction_id AS pre_arbitration_id, v.transaction_id AS reversal_id, b.transaction_id AS arbitration_id,
        a.principalid, s.source_ref AS mid, coalesce(s.amount_minor_units, 0) * 0.01 AS sale_amount,
        s.transaction_time AS sale_time, d.external_ref AS dispute_reference, d.transaction_time AS dispute_time,
        r.transaction_time AS response_time, p.transaction_time AS pre_arbitration_time,
        v.transaction_time AS reversal_time, c[3] AS reason, a.cust_email, a.dispute_reason, a.dispute_condition,
        reason ILIKE '%fraud%' AS is_fraud,
        r.description AS response_note, p.description AS pre_arbitration_note, v.description AS reversal_note,
        s.description AS sale_note, d.description AS dispute_note,
        b.transaction_time AS arbitration_time, b.description AS arbitration_note,
        (DATE '2024-05-20' - dispute_time::DATE)::INTEGER AS dispute_age,
        (DATE '2024-05-20' - response_time::DATE)::INTEGER AS response_age,
        DATE '2024-05-20' - pre_arbitration_time::DATE AS pre_arbitration_age,
        (pre_arbitration_time::DATE - response_time::DATE)::INTEGER AS pre_arbitration_days,
        (reversal_time::DATE - dispute_time::DATE)::INTEGER AS dispute_to_reversal_days,
        (reversal_time::DATE - pre_arbitration_time::DATE)::INTEGER AS pre_arbitration_to_reversal_days
    FROM (FROM ledger_events WHERE event_type_id = 0) s
    JOIN (FROM ledger_events WHERE event_type_id = 71 AND description IS NOT NULL) d
        ON d.txn_first_id = s.transaction_id
    JOIN authorisations a ON a.transactionid = s.external_ref
    JOIN (FROM lookup_rows WHERE name = 'reason_codes' AND try_cast(c[2] AS INTEGER) = 45) ON c[1] = a.dispute_reason
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 73) r ON r.txn_first_id = s.transaction_id
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 74) p ON p.txn_first_id = s.transaction_id
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 77) v ON v.txn_first_id = s.transaction_id
    LEFT JOIN (FROM ledger_events WHERE event_type_id = 79) b ON b.txn_first_id = s.transaction_id
)
SELECT
    *,
    CASE
        WHEN reversal_note IS NOT NULL
            OR response_age > 30 AND coalesce(pre_arbitration_id, reversal_id) IS NULL THEN 'Won'
        WHEN pre_arbitration_days IS NOT NULL AND reversal_id IS NULL AND pre_arbitration_age > 30
            OR dispute_age > 30 AND coalesce(response_note, pre_arbitration_note, reversal_note) IS NULL THEN 'Lost'
        WHEN pre_arbitration_days IS NOT NULL AND pre_arbitration_age <= 30
            OR dispute_age <= 30 AND coalesce(response_note, pre_arbitration_note, reversal_note) IS NULL
            OR response_age <= 30 AND coalesce(pre_arbitration_note, reversal_note) IS NULL THEN 'Pending'
    END AS collaboration_status,
    CASE
        WHEN reversal_note IS NOT NULL
            OR pre_arbitration_note IS NOT NULL AND pre_arbitration_to_reversal_days <= 30 THEN 'Won'
        WHEN reversal_id IS NULL THEN if(dispute_age > 60, 'Lost', 'Pending')
    END AS reversal_status
FROM staged
