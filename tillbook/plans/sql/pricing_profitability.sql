-- Turnover, costs and margin per month, business, card category and price point.
-- uses: card_categories
WITH totals AS (
    SELECT
        year(postingtime)::INTEGER AS year, month(postingtime)::INTEGER AS month, businessid, businessname,
        partnername, superpartner, p.firsttransactiondate, p.mcc, pricingplan, regionality, p.scheme,
        p.transactiontype, transactionstatus, card_category,
        if(protocolversion IS NULL, 'NONSEC', 'SEC') AS secure_flag,
        coalesce(incomevariable, 0) * 0.01 AS income_variable,
        round(coalesce(incomefixedfee, 0)::DECIMAL(20, 2) * rate, 2) AS income_fixed_fee_gbp,
        coalesce(c.transactionfeegbp, 0) AS transaction_fee_gbp,
        coalesce(markupvariable, 0) * 0.01 AS markup_variable,
        round(coalesce(markupfixedfee, 0)::DECIMAL(20, 2) * rate, 2) AS markup_fee_gbp,
        count(*) AS transaction_count,
        sum(coalesce(transactionamountgbp, 0)) AS turnover,
        sum(coalesce(incomeamountgbp, 0)) AS total_revenue,
        sum(coalesce(interchangegbp, 0)) AS interchange_fee,
        sum(coalesce(schemefeesgbp, 0) + coalesce(nonsales_schemefeesgbp, 0)) AS scheme_fees,
        sum(coalesce(c.transactionfeegbp, 0)) AS fee_revenue,
        sum(coalesce(markupamountgbp, 0)) AS markup_revenue,
        sum(coalesce(nonsales_schemefeesgbp, 0)) AS non_sale_fees
    FROM postings p
    LEFT JOIN captures c USING (principalid)
    LEFT JOIN authorisations USING (principalid)
    LEFT JOIN card_categories USING (principalid)
    LEFT JOIN merchants m ON m.merchant_id = businessid
    LEFT JOIN (FROM fx_rates WHERE to_currency ILIKE 'gbp')
        ON upper(from_currency) = upper(authcurrency) AND rate_date = starttime::DATE
    GROUP BY ALL
)
SELECT
    * EXCLUDE (non_sale_fees),
    total_revenue - interchange_fee - scheme_fees - non_sale_fees AS net_revenue,
    net_revenue - fee_revenue - markup_revenue AS msc_margin
FROM totals
