-- Visa volumes by month, jurisdiction, funding source, product group and spend class.
-- uses: visa_quarterly_lines
SELECT
    year(postingtime)::INTEGER AS posting_year, quarter(postingtime)::INTEGER AS posting_quarter,
    month(postingtime)::INTEGER AS posting_month, acquirer_bin, legal_entity, merchantcountry, cardissuecountry,
    transactiontype, productid, afs,
    MAP {
        'C': 'credit', 'H': 'deferred debit/charge', 'R': 'deferred debit/charge', 'D': 'debit', 'P': 'prepaid'
    }[upper(afs)] AS funding,
    CASE
        WHEN upper(productid)
            IN ('A', 'B', 'C', 'D', 'F', 'F2', 'I', 'I1', 'I2', 'J3', 'L', 'N', 'N1', 'N2', 'P', 'U', 'V')
            THEN 'Consumer'
        WHEN upper(productid) IN ('K', 'K1', 'S', 'S1', 'S2', 'S3', 'S4', 'S5', 'X', 'X1') THEN 'Commercial'
        WHEN upper(productid) IN ('G', 'G1', 'G3', 'G4', 'G5', 'S6') THEN 'Business'
        WHEN upper(productid) IN ('Q', 'Q2', 'Q3', 'Q4', 'Q5', 'Q6') THEN 'Private Label'
    END AS product_group,
    mcc, product, cp_cnp, jurisdiction, is_micro_state,
    if(mcc IN ('4111', '4112', '4131', '4900', '5411', '5541', '5542', '8398', '9311'), 'everydayspend', 'standard')
        AS spend_class,
    cashback_currency,
    count(transactionid) AS transaction_count, sum(transactionamountgbp) AS amount_gbp,
    sum(amount_eur) AS amount_eur, sum(cashback_value) AS cashback_value
FROM visa_quarterly_lines
GROUP BY ALL
