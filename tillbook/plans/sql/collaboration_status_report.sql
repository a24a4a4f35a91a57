-- Non-fraud disputes under the turn-taking rules.
-- uses: non_fraud_disputes
SELECT
    sale_id, dispute_id, response_id, pre_arbitration_id, reversal_id, arbitration_id, principalid, mid, sale_amount,
    dispute_age, response_age, pre_arbitration_days, collaboration_status AS status
FROM non_fraud_disputes
