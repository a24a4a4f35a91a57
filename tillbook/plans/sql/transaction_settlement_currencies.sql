-- The payout currency of each event of an acquiring account group.
SELECT transaction_id, external_ref, payer.currency_code_alpha3 AS settlement_currency
FROM ledger_events
JOIN stores own USING (account_group_id)
LEFT JOIN stores payer ON payer.account_group_id = own.payment_account_group_id
WHERE own.account_group_type ILIKE 'a'
