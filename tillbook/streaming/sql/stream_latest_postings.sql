-- The latest posting of each transaction.
SELECT DISTINCT ON (transactionid)
    transactionid, datalakeid, postingtime, transactiontype, transactionstatus, transactionamountgbp
FROM postings
WHERE transactionid IS NOT NULL
ORDER BY transactionid, postingtime DESC, datalakeid DESC
