-- The true counts that the activity sketches estimate.
-- uses: settled_postings
SELECT
    lower(scheme) AS scheme, grain, date_trunc(grain, postingtime)::DATE AS period_start, count(*) AS row_count,
    count(DISTINCT businessid) AS business_count, count(DISTINCT mid) AS store_count,
    count(DISTINCT transactionid) AS transaction_count
FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM settled_postings)
GROUP BY ALL
