-- Mastercard volumes by quarter and member number.
-- uses: mastercard_lines_in_full
SELECT
    year(postingtime)::INTEGER AS posting_year, quarter(postingtime)::INTEGER AS posting_quarter, ica,
    CASE jurisdiction
        WHEN 'Domestic' THEN 'Domestic Interchange Acquiring'
        WHEN 'INTRA_SEPA' THEN 'International Acquiring Within Region'
        ELSE 'International Acquiring Outside of Region'
    END AS reporting_bucket,
    consumer_commercial, debit_credit, transactiontype ILIKE 'refund' AS is_refund,
    count(transactionid) AS transaction_count, sum(transactionamountgbp) AS amount_gbp, sum(amount_eur) AS amount_eur
FROM (
    SELECT DISTINCT * EXCLUDE (merchantcountrycode, relationship, productsubtype, acquirer_bin)
    FROM mastercard_lines_in_full
)
LEFT JOIN (VALUES ('north', false, '70131'), ('north', true, '70393'), ('south', false, '70262'))
    icas (company, maestro, ica) ON company = lower(legal_entity) AND maestro = is_maestro
GROUP BY ALL
