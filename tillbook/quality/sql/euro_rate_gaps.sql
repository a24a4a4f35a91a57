-- The days and currencies of the scheme returns' payments that don't have exactly one, filled-in euro rate.
-- uses: settled_postings, lookup_rows
WITH countries AS (SELECT c[1] FROM lookup_rows WHERE name = 'jurisdictions' AND try_cast(c[4] AS BOOLEAN)),
classes AS (SELECT c[2] FROM lookup_rows WHERE name = 'transaction_classes' AND try_cast(c[1] AS INTEGER) <> 6),
needed AS (
    SELECT
        postingtime::DATE AS day, transactioncurrency AS currency,
        count(*) AS posting_count, sum(transactionamountgbp) AS amount_gbp
    FROM settled_postings
    WHERE scheme ILIKE 'visa' AND kind IN ('sale', 'sale with cashback', 'representment')
        OR scheme ILIKE 'mastercard' AND kind IN ('sale', 'sale with cashback', 'representment', 'refund')
            AND transactionclass IN (FROM classes)
            AND merchantcountry IN (FROM countries) AND cardissuecountry IN (FROM countries)
    GROUP BY ALL
)
SELECT
    needed.*, count(rate_date) AS rates,
    CASE count(rate_date) WHEN 0 THEN 'MISSING' WHEN 1 THEN 'EMPTY' ELSE 'CONFLICTING' END AS problem
FROM needed
LEFT JOIN (SELECT DISTINCT rate_date, from_currency, rate FROM fx_rates WHERE to_currency ILIKE 'eur')
    ON rate_date = day AND from_currency = currency
GROUP BY ALL
HAVING count(*) > 1 OR count(rate) = 0
