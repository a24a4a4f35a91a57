-- The daily financial mart, with every combination of matches spelled out. The mean is rounded in whole numbers.
-- uses: measured_postings, early_settlement_lines, lookup_rows
WITH spans AS (SELECT * REPLACE (coalesce(enddate, DATE '9999-12-31') AS enddate) FROM business_history),
totals AS (
    SELECT
        postingtime::DATE AS transactiondate, businessid, businessname, partnername, coalesce(s.channel, '') AS channel,
        pricingplan, mid, mcc, firsttransactiondate, merchantcountrycode, merchantcountry, cardissuecountry,
        transactionclass, transactioncurrency, regionality, scheme, product, cardproduct,
        coalesce(m.holder, '') AS salesperson, coalesce(c[2], '') AS credit_debit,
        coalesce(c[3], '') AS consumer_commercial, e.holder AS legal_entity,
        sum(in_scope)::BIGINT AS transactioncount, sum(turnover) AS turnover, sum(msc) AS msc,
        sum(authfees) AS authfees, sum(declinefees) AS declinefees, sum(chargebackrevenue) AS chargebackrevenue,
        sum(hrwrevenue) AS hrwrevenue, sum(refundrevenue) AS refundrevenue, sum(creditrevenue) AS creditrevenue,
        sum(copyrevenue) AS copyrevenue, sum(interchange_fee) AS interchange_fee, sum(totalrevenuegbp) AS totalrevenue,
        sum(coalesce(schemefeesgbp, 0)) AS schemefeessale, sum(coalesce(nonsales_schemefeesgbp, 0))
            AS schemefeesnonsale,
        sum(coalesce(markupamountgbp, 0)) AS esmarkup, sum(coalesce(incomewithoutmarkupgbp, 0)) AS esincome,
        sum(if(in_scope = 1, transactionamount, 0)) AS turnover_in_currency,
        sum(if(in_scope = 1 OR (settled AND transactiontype = 'Refund'), interchange, 0)) AS interchange_in_currency,
        sum(coalesce(authamountgbp, 0)) AS esamount, sum(coalesce(totalincomegbp, 0)) AS esgrossincome,
        (sum(coalesce(customergppercent, 0)) * 1000000)::HUGEINT AS millionths, count(*) AS n
    FROM measured_postings
    LEFT JOIN early_settlement_lines USING (transactionid)
    LEFT JOIN stores s ON store_id = mid
    LEFT JOIN (FROM lookup_rows WHERE name = 'card_types') ON c[1] = cardproduct
    LEFT JOIN (FROM spans WHERE kind = 'manager') m
        ON m.bid = businessid AND postingtime::DATE BETWEEN m.startdate AND m.enddate
    LEFT JOIN (FROM spans WHERE kind = 'legal_entity') e
        ON e.bid = businessid AND postingtime::DATE BETWEEN e.startdate AND e.enddate
    GROUP BY ALL
)
SELECT
    * EXCLUDE (millionths, n),
    (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(28, 0) * 0.000001 AS customergppercent
FROM totals
