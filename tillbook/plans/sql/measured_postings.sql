-- Every posting with its fee measures.
SELECT
    *,
    transactionstatus IN ('Commissioned', 'Paid', 'Reserved') AS settled,
    if(settled AND transactiontype IN ('Sale', 'Sale with Cashback'), 1, 0) AS in_scope,
    if(in_scope = 1, transactionamountgbp, 0) AS turnover,
    if(in_scope = 1, incomeamountgbp, 0) AS msc,
    if(settled OR transactionstatus = 'Pending', transactionfeegbp, 0) AS authfees,
    if(
        transactionstatus IN ('Rejected', 'Cancelled', 'Failed', 'Expired', 'Blocked', 'Declined'),
        if(incomeamountgbp = 0, transactionfeegbp, incomeamountgbp), 0
    ) AS declinefees,
    if(transactiontype IN (
        'Chargeback', 'Refund Chargeback', 'Second Chargeback', 'Chargeback Reversal',
        'Dispute', 'Dispute Response', 'Dispute Reversal', 'Pre-Arbitration', 'Liability Assignment'
    ), incomeamountgbp, 0) AS chargebackrevenue,
    if(transactiontype = 'High-Risk Warning', incomeamountgbp, 0) AS hrwrevenue,
    if(transactiontype IN ('Refund', 'Refund Reversal'), incomeamountgbp, 0) AS refundrevenue,
    if(transactiontype = 'Credit Transfer', incomeamountgbp, 0) AS creditrevenue,
    if(transactiontype = 'Copy Request', incomeamountgbp, 0) AS copyrevenue,
    if(in_scope = 1 OR (settled AND transactiontype = 'Refund'), interchangegbp, 0) AS interchange_fee
FROM postings
