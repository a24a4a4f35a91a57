-- The reconciliation summed in pounds by scheme codes too. Conversions are rounded in whole numbers of millionths.
-- uses: interchange_reconciliation_details, clearing_lines
WITH converted AS (
    SELECT *, [
        (sign(n) * sign(pence) * ((2 * abs(n) + abs(pence)) // (2 * abs(pence))))::DECIMAL(28, 0) * 0.000001
        FOR n IN [
            (value * 1000000)::HUGEINT * (transactionamountgbp * 100)::HUGEINT
            FOR value IN [clearing_amount, clearing_fee, precise_fee]
        ]
    ] AS gbp
    FROM (SELECT *, nullif(transactionamount * 100, 0)::HUGEINT AS pence FROM interchange_reconciliation_details)
),
totals AS (
    SELECT
        reason, posted_on, transactiontype, transactioncurrency, clearing_currency, intchg_rate_tier, rate_designator,
        productid, afs, regionality, mcc, merchantcountry, business_days, settlement_days,
        try_cast(t[36:41] AS INTEGER) // 10000 AS transaction_code, try_cast(t[98:100] AS INTEGER) AS function_code,
        t[105:108] AS clearing_mcc, t[272:274] AS acceptor_country, t[275:277] AS clearing_product,
        trim(t[278:280], ' ') AS licensed_product, trim(t[404:406], ' ') AS card_programme,
        trim(t[407:407], ' ') AS business_service_type, trim(t[408:413], ' ') AS business_service_id,
        count(transactionamount) AS posting_count, count(clearing_amount) AS clearing_count,
        sum(coalesce(transactionamountgbp, 0)) AS amount_gbp, sum(coalesce(interchangegbp, 0)) AS interchange_gbp,
        sum(coalesce(gbp[1], 0)) AS clearing_amount_gbp, sum(coalesce(gbp[2], 0)) AS clearing_fee_gbp,
        sum(coalesce(gbp[3], 0)) AS precise_fee_gbp
    FROM converted
    LEFT JOIN clearing_lines USING (path, line_no)
    GROUP BY ALL
)
SELECT
    *,
    interchange_gbp - precise_fee_gbp AS precise_delta_gbp,
    coalesce(posting_count - nullif(clearing_count, 0), 1) AS count_variance,
    coalesce(amount_gbp - nullif(clearing_amount_gbp, 0), 1) AS amount_variance,
    coalesce(interchange_gbp - nullif(clearing_fee_gbp, 0), 1) AS interchange_variance
FROM totals
