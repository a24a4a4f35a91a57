-- The times of each non-fraud dispute's stages.
-- uses: non_fraud_disputes
SELECT
    sale_id, dispute_id, response_id, pre_arbitration_id, reversal_id, arbitration_id, principalid, mid, sale_amount,
    sale_time, dispute_reference, dispute_time, response_time, pre_arbitration_time, reversal_time, reason, cust_email
FROM non_fraud_disputes
