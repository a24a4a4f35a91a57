-- The chargebacks on this year's sales.
-- uses: judged_chargebacks
SELECT
    sale_id, chargeback_id, representment_id, second_chargeback_id, reversal_id, principalid, mid,
    chargeback_reference, sale_amount, sale_time, chargeback_time, cust_email, status
FROM judged_chargebacks
WHERE sale_note IS NOT NULL AND chargeback_note IS NOT NULL AND mid IS NOT NULL AND sale_time >= DATE '2024-01-01'
