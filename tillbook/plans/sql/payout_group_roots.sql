-- Each account group's root, found by walking down from the roots. What is never reached is circular.
WITH RECURSIVE reached (account_group_id, root_group_id, hops, payout_currency) AS (
    SELECT account_group_id, account_group_id, 0, currency_code_alpha3
    FROM stores s
    WHERE NOT EXISTS (
        FROM stores p WHERE p.account_group_id = s.payment_account_group_id AND p.account_group_id <> s.account_group_id
    )
    UNION ALL
    SELECT s.account_group_id, root_group_id, hops + 1, payout_currency
    FROM reached r
    JOIN stores s ON s.payment_account_group_id = r.account_group_id AND s.account_group_id <> r.account_group_id
)
SELECT account_group_id, root_group_id, hops, payout_currency, hops IS NULL AS is_circular
FROM stores LEFT JOIN reached USING (account_group_id)
