-- Revenue and profit per month, business and account managers.
-- uses: revenue_statement
SELECT * EXCLUDE (
    auto_early_settlement, gateway_revenue, pci_revenue, account_updater_revenue, fx_revenue,
    manual_early_settlement_revenue, remittance_revenue, manual_adjustment_revenue, three_ds_revenue,
    manual_adjustment_cost, fx_cost, three_ds_cost, partner_commission, third_party_gateway_cost, remittance_cost,
    value_allocated_scheme_fee, value_allocated_interchange, sales_commission
)
FROM revenue_statement
