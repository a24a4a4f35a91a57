-- The time and description of every stage of each chargeback, with the waits between and since them.
-- uses: judged_chargebacks
SELECT
    mid, principalid, sale_amount, sale_id, sale_time, sale_note, chargeback_id, chargeback_time, chargeback_note,
    representment_id, representment_time, answer AS representment_note,
    second_chargeback_id, second_chargeback_time, second_chargeback_note, reversal_id, reversal_time, reversal_note,
    chargeback_reference, second_days::INTEGER AS second_days, reversal_days::INTEGER AS reversal_days,
    first_age::INTEGER AS chargeback_age, answer_age::INTEGER AS representment_age,
    second_age::INTEGER AS second_chargeback_age, status
FROM judged_chargebacks
WHERE sale_note IS NOT NULL AND chargeback_id IS NOT NULL
