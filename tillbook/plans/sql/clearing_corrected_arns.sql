-- Clearing records under the ARN of their posting, once per combination of matches.
-- uses: load_clearing_files, refund_to_sale_map, reconcilable_postings
SELECT
    path, line_no, r.arn, fee_code,
    CASE
        WHEN direction = 1 OR direction = -1 AND kind = 'refund' THEN r.arn
        WHEN direction = -1 AND kind = 'sale' THEN refund_arn
    END AS correct_arn,
    amount * 0.01 AS clearing_amount,
    direction * fee * 0.01 AS clearing_fee,
    direction * if(extended_indicator = 1, extended_fee, fee * 10000) * 0.000001 AS precise_fee,
    currency_code, rate_designator, business_date, settlement_date
FROM (SELECT *, CASE fee_code WHEN 19 THEN 1 WHEN 29 THEN -1 END AS direction FROM load_clearing_files) r
LEFT JOIN refund_to_sale_map ON sale_arn = r.arn
LEFT JOIN reconcilable_postings p ON p.arn = r.arn
