-- The times of each sale's chargeback stages.
-- uses: judged_chargebacks
SELECT
    sale_id, chargeback_id, representment_id, second_chargeback_id, reversal_id, principalid, mid, sale_amount,
    sale_time, chargeback_reference, chargeback_time, representment_time, second_chargeback_time, reversal_time,
    cust_email
FROM judged_chargebacks
