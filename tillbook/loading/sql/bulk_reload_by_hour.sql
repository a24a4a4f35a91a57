-- Control totals of the ledger per clock hour.
SELECT date_diff('hour', min(hour_start) OVER (), hour_start) AS slice_no, *
FROM (
    SELECT
        date_trunc('hour', transaction_time) AS hour_start, count(*) AS row_count, max(transaction_time) AS last_time,
        sum(coalesce(length(description), 0))::BIGINT AS description_chars
    FROM ledger_events
    GROUP BY 1
)
