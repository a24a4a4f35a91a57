-- The last seven days of the direct transactions report.
-- uses: direct_daily_transactions
SELECT * FROM direct_daily_transactions WHERE transaction_date BETWEEN DATE '2024-05-13' AND DATE '2024-05-19'
