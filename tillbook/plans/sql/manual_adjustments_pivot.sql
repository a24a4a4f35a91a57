-- The adjustments in force, with one column per measure.
-- uses: latest_manual_adjustments
WITH entries AS (
    SELECT
        date_trunc('month', period)::DATE AS period_start, bid, comment,
        lower(type) AS t, coalesce(revenue, 0) AS r, coalesce(cos, 0) AS c
    FROM latest_manual_adjustments
)
SELECT
    period_start, bid, comment,
    sum(if(t = 'gateway', r, 0)) AS gateway_revenue,
    sum(if(t = 'pci', r, 0)) AS pci_revenue,
    sum(if(t = 'account_updater', r, 0)) AS account_updater_revenue,
    sum(if(t = 'fx', r, 0)) AS fx_revenue,
    sum(if(t = 'manual_early_settlement', r, 0)) AS manual_early_settlement_revenue,
    sum(if(t = 'remittance', r, 0)) AS remittance_revenue,
    sum(if(t = 'manual_adjustment', r, 0)) AS manual_adjustment_revenue,
    sum(if(t = '3ds', r, 0)) AS three_ds_revenue,
    sum(if(t = 'partner_commission', r, 0)) AS partner_commission,
    sum(if(t = 'sales_commission', r, 0)) AS sales_commission,
    sum(if(t = 'interchange_adjustment', r, 0)) AS interchange_adjustment,
    sum(if(t = 'scheme_fee_adjustment', r, 0)) AS scheme_fee_adjustment,
    sum(if(t = 'fx', c, 0)) AS fx_cost,
    sum(if(t = 'remittance', c, 0)) AS remittance_cost,
    sum(if(t = 'manual_adjustment', c, 0)) AS manual_adjustment_cost,
    sum(if(t = '3ds', c, 0)) AS three_ds_cost,
    sum(if(t = 'value_allocated_scheme_fee', c, 0)) AS value_allocated_scheme_fee,
    sum(if(t = 'value_allocated_interchange', c, 0)) AS value_allocated_interchange,
    sum(if(t IN ('third_party_gateway_cost', 'third_party_gateway_cost_adjustment'), c, 0)) AS third_party_gateway_cost
FROM entries
WHERE r <> 0 OR c <> 0
GROUP BY ALL
