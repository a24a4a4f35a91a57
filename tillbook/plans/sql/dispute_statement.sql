-- The time and description of every stage of each non-fraud dispute, with the waits between and since them.
-- uses: non_fraud_disputes
SELECT
    mid, principalid, sale_amount, sale_id, sale_time, sale_note, dispute_id, dispute_time, dispute_note,
    response_id, response_time, response_note, pre_arbitration_id, pre_arbitration_time, pre_arbitration_note,
    reversal_id, reversal_time, reversal_note, arbitration_id, arbitration_time, arbitration_note,
    dispute_reference, reason, pre_arbitration_days, dispute_age, response_age,
    pre_arbitration_age::INTEGER AS pre_arbitration_age, collaboration_status AS status
FROM non_fraud_disputes
