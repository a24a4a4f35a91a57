-- The lines behind the revenue report, each with its profit chain.
-- uses: revenue_breakdown
SELECT
    source, period_start, bid, comment, transaction_count, turnover, acq_revenue, total_revenue, interchange_fee,
    scheme_fee, net_revenue, gross_profit, adjusted_gross_profit
FROM revenue_breakdown
