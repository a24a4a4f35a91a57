-- The distinct classified payments behind the Visa return for August 2023.
-- uses: settled_postings, cashback_values, lookup_rows
WITH countries AS (
    SELECT upper(c[1]) AS country, upper(c[2]) AS zone, try_cast(c[3] AS BOOLEAN) AS is_micro
    FROM lookup_rows
    WHERE name = 'visa_countries'
),
classes AS (
    SELECT c[2] AS transactionclass, try_cast(c[1] AS INTEGER) AS class_id
        FROM lookup_rows WHERE name = 'transaction_classes'
)
SELECT DISTINCT
    postingtime, p.transactionid, p.transactiontype, transactionstatus, merchantcountry, cardissuecountry, p.mcc,
    product, transactionamountgbp, transactionamount::DECIMAL(20, 2) * rate AS amount_eur, arn[2:7] AS acquirer_bin,
    productid, afs, legal_entity,
    if(class_id = 6, 'Credit Transfer', if(class_id BETWEEN 1 AND 3, 'CNP', 'CP')) AS cp_cnp,
    CASE
        WHEN merchantcountry = cardissuecountry OR home.zone = 'DOMESTIC' AND issuer.zone = 'DOMESTIC' THEN 'Domestic'
        WHEN home.zone = 'EUROPE_EEA' AND issuer.zone = 'EUROPE_EEA' THEN 'Europe_EEA'
        WHEN home.zone IN ('DOMESTIC', 'EUROPE_EEA', 'EUROPE_OTHERS')
            AND issuer.zone IN ('DOMESTIC', 'EUROPE_EEA', 'EUROPE_OTHERS') THEN 'Europe_Non_EEA'
        ELSE 'International'
    END AS jurisdiction,
    coalesce(home.is_micro, false) AS is_micro_state, cashback_currency, cashback_value
FROM settled_postings p
LEFT JOIN classes USING (transactionclass)
LEFT JOIN countries home ON home.country = upper(merchantcountry)
LEFT JOIN countries issuer ON issuer.country = upper(cardissuecountry)
LEFT JOIN (FROM fx_rates WHERE to_currency ILIKE 'eur')
    ON from_currency = transactioncurrency AND rate_date = postingtime::DATE
LEFT JOIN authorisations USING (principalid)
LEFT JOIN merchants m ON m.merchant_id = businessid
LEFT JOIN cashback_values v ON v.transactionid = p.transactionid
WHERE p.scheme ILIKE 'visa' AND kind IN ('sale', 'sale with cashback', 'representment')
    AND postingtime::DATE BETWEEN DATE '2023-08-01' AND DATE '2023-08-31'
