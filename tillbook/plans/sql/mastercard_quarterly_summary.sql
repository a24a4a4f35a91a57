-- Mastercard volumes by month, reporting bucket and product.
-- uses: mastercard_quarterly_lines
SELECT
    year(postingtime)::INTEGER AS posting_year, quarter(postingtime)::INTEGER AS posting_quarter,
    month(postingtime)::INTEGER AS posting_month, legal_entity, merchantcountry, transactiontype, transactionstatus,
    transactionclass, productid, afs, mcc, cp_cnp, jurisdiction,
    CASE jurisdiction
        WHEN 'Domestic' THEN 'Domestic Interchange Acquiring'
        WHEN 'INTRA_SEPA' THEN 'International Acquiring Within Region'
        ELSE 'International Acquiring Outside of Region'
    END AS reporting_bucket,
    consumer_commercial, debit_credit, maestro_flag, cashback_currency,
    count(transactionid) AS transaction_count, sum(transactionamountgbp) AS amount_gbp,
    sum(amount_eur) AS amount_eur, sum(cashback_value) AS cashback_value
FROM mastercard_quarterly_lines
GROUP BY ALL
