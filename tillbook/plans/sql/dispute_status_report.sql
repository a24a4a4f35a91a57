-- Non-fraud disputes under the reversal rule.
-- uses: non_fraud_disputes
SELECT
    sale_id, dispute_id, response_id, pre_arbitration_id, reversal_id, arbitration_id, principalid, mid, sale_amount,
    dispute_age, dispute_to_reversal_days, pre_arbitration_to_reversal_days, reversal_status AS status
FROM non_fraud_disputes
