-- The latest sale behind each refund's ARN.
SELECT DISTINCT ON (r.arn) r.arn AS refund_arn, s.arn AS sale_arn, s.postingtime AS sale_time
FROM postings r
LEFT JOIN (FROM postings WHERE transactiontype ILIKE 'sale') s USING (tran_first_ref)
WHERE r.transactiontype ILIKE 'refund' AND r.arn IS NOT NULL
ORDER BY r.arn, s.postingtime DESC NULLS LAST, s.datalakeid DESC
