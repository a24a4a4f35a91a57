-- The daily mart by month and business.
-- uses: financial_report_records
SELECT
    date_trunc('month', transactiondate)::DATE AS period_start, businessid AS bid,
    sum(transactioncount)::BIGINT AS transaction_count,
    sum(coalesce(turnover, 0)) AS turnover,
    sum(coalesce(totalrevenue, 0)) AS acq_total_revenue,
    sum(esmarkup) AS auto_early_settlement,
    sum(coalesce(interchange_fee, 0)) AS interchange_fee,
    sum(schemefeessale + schemefeesnonsale) AS scheme_fee
FROM financial_report_records
GROUP BY ALL
