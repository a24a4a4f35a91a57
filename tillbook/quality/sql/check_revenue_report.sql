-- The rows of the revenue report that break each rule.
-- uses: combined_revenue_report
WITH nulls AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (mcc, first_transaction_date))) FROM combined_revenue_report)
SELECT column_name, 'not_null' AS test, failing_rows FROM nulls UNPIVOT (failing_rows FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'is_first_trading_month', 'accepted_values', count(*)
FROM combined_revenue_report WHERE is_first_trading_month NOT IN ('Yes', 'No')
UNION ALL
SELECT 'existing_or_new', 'accepted_values', count(*)
FROM combined_revenue_report WHERE existing_or_new NOT IN ('Existing', 'New', 'Unknown')
