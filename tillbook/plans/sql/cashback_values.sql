-- The cashback on each sale, rounded in whole numbers of hundredths.
-- uses: lookup_rows
WITH currencies AS (
    SELECT c[1] AS authcurrency, (10 ** try_cast(c[3] AS INTEGER))::HUGEINT AS units
    FROM lookup_rows
    WHERE name = 'currency_codes'
)
SELECT
    principalid, transactionid, authcurrency AS cashback_currency,
    (sign(other_amount) * ((200 * abs(other_amount) + units) // (2 * units)))::DECIMAL(18, 0) * 0.01 AS cashback_value
FROM authorisations LEFT JOIN currencies USING (authcurrency)
WHERE transactiontype = 1 AND other_amount <> 0
