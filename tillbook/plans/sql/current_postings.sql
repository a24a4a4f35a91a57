-- Each transaction's latest posting, with its type in lower case and whether it is settled.
SELECT
    *, lower(transactiontype) AS kind, lower(transactionstatus) IN ('commissioned', 'paid', 'reserved') AS is_settled
FROM postings
WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY postingtime DESC, datalakeid DESC) = 1
