-- The chargeback status of each sale that has a description.
-- uses: judged_chargebacks
SELECT
    sale_id, chargeback_id, representment_id, second_chargeback_id, reversal_id, principalid, mid, sale_amount,
    second_days::INTEGER AS second_days, reversal_days::INTEGER AS reversal_days, status
FROM judged_chargebacks
WHERE sale_note IS NOT NULL
