-- The three sources of the revenue report, each with the revenues, costs and part of the profit chain that it can have.
-- uses: financial_records_by_month, manual_adjustments_pivot, non_sale_scheme_fees
SELECT
    'FINANCIAL_REPORT_RECORD' AS source, period_start, bid, '' AS comment, transaction_count, turnover,
    acq_total_revenue - auto_early_settlement AS acq_revenue, auto_early_settlement,
    acq_total_revenue AS total_revenue, interchange_fee, scheme_fee,
    total_revenue - interchange_fee - scheme_fee AS net_revenue,
    net_revenue AS gross_profit,
    net_revenue AS adjusted_gross_profit
FROM financial_records_by_month
UNION ALL BY NAME
SELECT
    'MANUAL_ADJUSTMENT' AS source, *, 0 AS transaction_count, 0 AS turnover, 0 AS acq_revenue,
    gateway_revenue + pci_revenue + account_updater_revenue + fx_revenue + manual_early_settlement_revenue
        + remittance_revenue + manual_adjustment_revenue + three_ds_revenue AS total_revenue,
    interchange_adjustment AS interchange_fee, scheme_fee_adjustment AS scheme_fee,
    total_revenue - interchange_fee - scheme_fee - manual_adjustment_cost - fx_cost - three_ds_cost AS net_revenue,
    net_revenue - partner_commission - third_party_gateway_cost - remittance_cost AS gross_profit,
    gross_profit - value_allocated_scheme_fee - value_allocated_interchange AS adjusted_gross_profit
FROM manual_adjustments_pivot
UNION ALL BY NAME
SELECT
    'NON_SALES_SCHEME_FEE' AS source, period_start, bid, comment, 0 AS transaction_count, 0 AS turnover,
    0 AS acq_revenue, 0 AS total_revenue, 0 AS interchange_fee, coalesce(fee, 0) AS scheme_fee,
    -scheme_fee AS net_revenue, -scheme_fee AS gross_profit, -scheme_fee AS adjusted_gross_profit
FROM (SELECT DISTINCT period_start, bid, comment, scheme_fee AS fee FROM non_sale_scheme_fees)
