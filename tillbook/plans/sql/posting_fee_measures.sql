-- The fee measures of every posting.
-- uses: measured_postings
SELECT
    datalakeid, in_scope, turnover, msc, authfees, declinefees,
    chargebackrevenue, hrwrevenue, refundrevenue, creditrevenue, copyrevenue, interchange_fee
FROM measured_postings
