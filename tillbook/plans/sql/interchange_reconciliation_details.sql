-- Each reconcilable posting beside what was cleared, once per combination of matches.
-- uses: reconcilable_postings, clearing_corrected_arns, transaction_criteria_and_charge, lookup_rows
SELECT
    p.datalakeid, p.arn, postingtime::DATE AS posted_on, p.transactiontype, transactioncurrency, regionality, mcc,
    merchantcountry, transactionamount, transactionamountgbp, interchange, interchangegbp,
    t.productid, t.afs, a.intchg_rate_tier, r.path, r.line_no, rate_designator, c[1] AS clearing_currency,
    clearing_amount, clearing_fee, precise_fee,
    (business_date - posted_on)::INTEGER AS business_days,
    (settlement_date - posted_on)::INTEGER AS settlement_days,
    CASE
        WHEN r.path IS NULL THEN 'NOT_FOUND'
        WHEN transactioncurrency <> clearing_currency THEN 'CURRENCY_NOT_MATCHED'
        WHEN abs(transactionamount - clearing_amount) < 1 AND interchange = clearing_fee THEN 'ROUNDING'
        ELSE 'OTHERS'
    END AS reason
FROM reconcilable_postings p
LEFT JOIN clearing_corrected_arns r ON correct_arn = p.arn
LEFT JOIN transaction_criteria_and_charge t USING (transactionid)
LEFT JOIN authorisations a USING (transactionid)
LEFT JOIN (FROM lookup_rows WHERE name = 'currency_codes') ON try_cast(c[2] AS INTEGER) = currency_code
