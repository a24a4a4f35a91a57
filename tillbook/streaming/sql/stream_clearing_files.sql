-- Clearing totals per settlement day, currency and fee code.
-- uses: load_clearing_files
SELECT
    settlement_date, currency_code, fee_code,
    count(*) AS record_count, sum(amount)::BIGINT AS amount, sum(fee)::BIGINT AS fee
FROM load_clearing_files
GROUP BY ALL
