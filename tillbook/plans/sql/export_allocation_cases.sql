-- The fraud disputes on this year's sales.
-- uses: judged_disputes
SELECT
    sale_id, dispute_id, response_id, pre_arbitration_id, reversal_id, arbitration_id, principalid, mid,
    dispute_reference, sale_amount, sale_time, dispute_time, reason, cust_email, reversal_status AS status
FROM judged_disputes
WHERE is_fraud AND mid IS NOT NULL AND sale_time >= DATE '2024-01-01'
