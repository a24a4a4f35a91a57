-- Every revenue, cost and profit per month, business and account managers.
-- uses: revenue_breakdown, revenue_account_managers, financial_report_records
WITH first_months AS (
    SELECT businessid, date_trunc('month', min(transactiondate)) AS first_month
    FROM financial_report_records
    WHERE turnover > 0
    GROUP BY businessid
),
lines AS (SELECT *, list_position([999991, 999992, 999993, 999994, 999995], bid) AS bucket FROM revenue_breakdown)
SELECT
    d.period_start,
    if(bucket IS NULL, d.bid::VARCHAR, 'ADJ') AS business_id,
    if(
        bucket IS NULL, coalesce(merchant_name, ''),
        [comment, 'ATM', 'Issuing', 'ACQ Business Account', 'Gateway Fees - Acceptance COS'][bucket]
    ) AS business_name,
    if(bucket IS NULL, coalesce(channel, ''), ['', 'ATM', 'Other', 'Other', 'Other'][bucket]) AS channel,
    coalesce(partner_name, '') AS partner_name, coalesce(legal_entity, '') AS legal_entity, mcc,
    firsttransactiondate AS first_transaction_date,
    if(firsttransactiondate IS NULL, 'Unknown', if(year(firsttransactiondate) < 2024, 'Existing', 'New'))
        AS existing_or_new,
    if(d.period_start = first_month, 'Yes', 'No') AS is_first_trading_month,
    comment, merchant_account_manager, partner_account_manager,
    sum(transaction_count)::BIGINT AS transaction_count, sum(turnover) AS turnover, sum(acq_revenue) AS acq_revenue,
    sum(total_revenue) AS total_revenue, sum(interchange_fee) AS interchange_fee, sum(scheme_fee) AS scheme_fee,
    sum(net_revenue) AS net_revenue, sum(gross_profit) AS gross_profit,
    sum(adjusted_gross_profit) AS adjusted_gross_profit,
    sum(coalesce(auto_early_settlement, 0)) AS auto_early_settlement,
    sum(coalesce(gateway_revenue, 0)) AS gateway_revenue,
    sum(coalesce(pci_revenue, 0)) AS pci_revenue,
    sum(coalesce(account_updater_revenue, 0)) AS account_updater_revenue,
    sum(coalesce(fx_revenue, 0)) AS fx_revenue,
    sum(coalesce(manual_early_settlement_revenue, 0)) AS manual_early_settlement_revenue,
    sum(coalesce(remittance_revenue, 0)) AS remittance_revenue,
    sum(coalesce(manual_adjustment_revenue, 0)) AS manual_adjustment_revenue,
    sum(coalesce(three_ds_revenue, 0)) AS three_ds_revenue,
    sum(coalesce(manual_adjustment_cost, 0)) AS manual_adjustment_cost,
    sum(coalesce(fx_cost, 0)) AS fx_cost,
    sum(coalesce(three_ds_cost, 0)) AS three_ds_cost,
    sum(coalesce(partner_commission, 0)) AS partner_commission,
    sum(coalesce(third_party_gateway_cost, 0)) AS third_party_gateway_cost,
    sum(coalesce(remittance_cost, 0)) AS remittance_cost,
    sum(coalesce(value_allocated_scheme_fee, 0)) AS value_allocated_scheme_fee,
    sum(coalesce(value_allocated_interchange, 0)) AS value_allocated_interchange,
    sum(coalesce(sales_commission, 0)) AS sales_commission
FROM lines d
JOIN revenue_account_managers a
    ON a.period_start IS NOT DISTINCT FROM d.period_start AND a.bid IS NOT DISTINCT FROM d.bid
LEFT JOIN merchants ON merchant_id = d.bid
LEFT JOIN first_months ON businessid = d.bid
GROUP BY ALL
