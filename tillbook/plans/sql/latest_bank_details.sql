-- Each merchant's newest payee.
SELECT DISTINCT ON (merchant_id)
    merchant_id, payee.payee_id, regexp_replace(payee.bank_sortcode, '[- ]', '', 'g') AS bank_sort_code,
    payee.bank_account_number
FROM (
    SELECT try_cast(owner_ref AS BIGINT) AS merchant_id, store_id, generate_subscripts(payees, 1)
        AS n, unnest(payees) AS payee
    FROM stores
    WHERE regexp_full_match(owner_ref, '\d+')
)
WHERE merchant_id IS NOT NULL AND payee.payee_id IS NOT NULL
ORDER BY merchant_id, payee.payee_id DESC, store_id DESC, n DESC
