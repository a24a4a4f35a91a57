-- The captures of sales that carry a markup.
SELECT
    transactioncaptureid, transactionid, authamountgbp, totalincomegbp, markupamountgbp,
    totalincomegbp::DECIMAL(28, 2) - markupamountgbp AS incomewithoutmarkupgbp
FROM captures JOIN authorisations USING (principalid)
WHERE markupamount > 0 AND transactiontype = 1
