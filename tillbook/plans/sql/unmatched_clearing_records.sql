-- The clearing records that no reconcilable posting accounts for.
-- uses: load_clearing_files, clearing_corrected_arns, reconcilable_postings
SELECT
    path, line_no, arn, fee_code, settlement_date, amount * 0.01 AS clearing_amount,
    CASE
        WHEN fee_code NOT IN (19, 29) THEN 'UNKNOWN_FEE_CODE'
        WHEN arn IN (SELECT arn FROM postings) THEN 'NOT_RECONCILABLE'
        ELSE 'UNKNOWN_ARN'
    END AS cause
FROM load_clearing_files
ANTI JOIN (FROM clearing_corrected_arns WHERE correct_arn IN (SELECT arn FROM reconcilable_postings))
    USING (path, line_no)
