-- Daily totals of direct card-not-present trade.
-- uses: direct_postings, store_proprietor_types, transaction_settlement_currencies
SELECT
    postingtime::DATE AS transaction_date, transactiontype, transactionstatus, last_activity_date,
    firsttransactiondate, scheme, product, relationship, mcc, transactionclass, merchantcountrycode, merchantcountry,
    businessid, mid, terminalid, transactioncurrency, merchant_proprietor_type, settlement_currency,
    count(transactionid) AS transaction_count, sum(transactionamount) AS amount, sum(transactionamountgbp) AS amount_gbp
FROM direct_postings
LEFT JOIN store_proprietor_types ON store_id = mid
LEFT JOIN transaction_settlement_currencies ON external_ref = transactionid
LEFT JOIN (
    SELECT mid, max(postingtime)::DATE AS last_activity_date FROM postings WHERE year(postingtime) >= 2023 GROUP BY mid
) USING (mid)
WHERE product ILIKE 'cnp' AND mcc <> '4121'
GROUP BY ALL
