-- Settled sales per business and day, each posting once.
SELECT
    businessid, postingtime::DATE AS posting_date, count(*) AS transaction_count,
    sum(coalesce(transactionamountgbp, 0)) AS turnover, sum(coalesce(totalrevenuegbp, 0)) AS revenue
FROM (SELECT DISTINCT * FROM postings)
WHERE transactiontype IN ('Sale', 'Sale with Cashback') AND transactionstatus IN ('Commissioned', 'Paid', 'Reserved')
GROUP BY ALL
