-- Each settled or booked payment with what the postings and the ledger say about it.
-- uses: current_postings
WITH sides AS (
    SELECT
        coalesce(transactionid, external_ref) AS transactionid, datalakeid,
        if(kind = 'refund', -transactionamount, transactionamount) AS lake_amount,
        count(transaction_id) AS ledger_count,
        (sum(amount_minor_units * (1 - 2 * event_type_id))::DECIMAL(26, 0) * 0.01) AS ledger_amount
    FROM (FROM current_postings WHERE is_settled AND kind IN ('sale', 'sale with cashback', 'refund'))
    FULL JOIN (FROM ledger_events WHERE event_type_id IN (0, 1) AND external_ref IS NOT NULL)
        ON external_ref = transactionid
    GROUP BY ALL
)
SELECT *, CASE
    WHEN datalakeid IS NULL THEN 'LEDGER_ONLY'
    WHEN ledger_count = 0 THEN 'LAKE_ONLY'
    WHEN ledger_count > 1 THEN 'BOOKED_AGAIN'
    WHEN lake_amount = ledger_amount THEN 'MATCHED'
    WHEN lake_amount <> ledger_amount THEN 'AMOUNT_DIFFERS'
    ELSE 'NO_AMOUNT'
END AS outcome
FROM sides
