-- The distinct classified payments behind the Mastercard return, with every column that a summary uses.
-- uses: settled_postings, cashback_values, lookup_rows
WITH countries AS (
    SELECT c[1] AS country, try_cast(c[2] AS BOOLEAN)::INTEGER AS sepa
    FROM lookup_rows
    WHERE name = 'jurisdictions' AND try_cast(c[4] AS BOOLEAN)
),
classes AS (
    SELECT c[2] AS transactionclass, try_cast(c[1] AS INTEGER) AS class_id
        FROM lookup_rows WHERE name = 'transaction_classes'
)
SELECT DISTINCT
    postingtime, p.transactionid, p.transactiontype, transactionstatus, transactionclass, merchantcountry,
    cardissuecountry, p.mcc, transactionamountgbp, transactionamount::DECIMAL(20, 2) * rate AS amount_eur,
    productid, afs, legal_entity,
    if(class_id BETWEEN 1 AND 3, 'CNP', 'CP') AS cp_cnp,
    if(
        merchantcountry = cardissuecountry, 'Domestic',
        coalesce(['INTRA_NON_SEPA', 'INTER_EUROPEAN', 'INTRA_SEPA'][1 + home.sepa + issuer.sepa], 'INTER_REGIONAL')
    ) AS jurisdiction,
    coalesce(c[2], 'CONSUMER') AS consumer_commercial,
    if(c[3] ILIKE 'debit', 'DEBIT', 'CREDIT') AS debit_credit,
    if(try_cast(c[4] AS BOOLEAN), 'MAESTRO', '') AS maestro_flag, try_cast(c[4] AS BOOLEAN) AS is_maestro,
    cashback_currency, cashback_value, merchantcountrycode, relationship, productsubtype,
    if(arn[2:7] IN (SELECT b.c[2] FROM lookup_rows b WHERE b.name = 'bin_map'), arn[2:7], NULL) AS acquirer_bin
FROM settled_postings p
JOIN classes USING (transactionclass)
JOIN countries home ON home.country = merchantcountry
JOIN countries issuer ON issuer.country = cardissuecountry
JOIN fx_rates ON from_currency = transactioncurrency AND rate_date = postingtime::DATE AND to_currency ILIKE 'eur'
LEFT JOIN authorisations USING (principalid)
LEFT JOIN (FROM lookup_rows WHERE name = 'mastercard_products') ON upper(c[1]) = upper(productid)
LEFT JOIN merchants m ON m.merchant_id = businessid
LEFT JOIN cashback_values v ON v.transactionid = p.transactionid
WHERE p.scheme ILIKE 'mastercard' AND kind IN ('sale', 'sale with cashback', 'representment', 'refund')
    AND class_id <> 6
