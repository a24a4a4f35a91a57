-- The postings whose status is a settled one in any case, with their type in lower case.
SELECT *, lower(transactiontype) AS kind
FROM postings
WHERE lower(transactionstatus) IN ('commissioned', 'paid', 'reserved')
