-- Each transaction's latest posting with its captures and card criteria.
SELECT
    datalakeid, transactioncaptureid, p.transactionid, principalid, interchangeratedescriptor, interchangeamountgbp,
    a.scheme, afs, productid, productsubtype
FROM (SELECT DISTINCT ON (transactionid) * FROM postings ORDER BY transactionid, postingtime DESC, datalakeid DESC) p
JOIN captures USING (principalid)
LEFT JOIN authorisations a USING (principalid)
