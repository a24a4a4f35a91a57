-- One row per clearing record and rule that it breaks.
-- uses: load_clearing_files
SELECT path, line_no, 'same_currency' AS test, currency_code::BIGINT AS found
FROM load_clearing_files WHERE currency_code <> transaction_currency_code
UNION ALL
SELECT path, line_no, 'fee_code', fee_code FROM load_clearing_files WHERE fee_code NOT IN (19, 29)
UNION ALL
SELECT path, line_no, 'amount', amount FROM load_clearing_files WHERE amount < 0
UNION ALL
SELECT path, line_no, 'extended_fee', extended_fee FROM load_clearing_files WHERE extended_fee < 0
