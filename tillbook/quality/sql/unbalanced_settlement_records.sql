-- The settlement summary records that don't add up.
-- uses: load_settlement_summary
SELECT
    path, line_no, name, credit_amount, debit_amount,
    try_cast(regexp_replace(regexp_replace(total_amount, ',|CR$', '', 'g'), '(.*)DB$', '-\1') AS DECIMAL(28, 2))
        AS printed_total,
    coalesce(printed_total, 0) - coalesce(credit_amount, 0) + coalesce(debit_amount, 0) AS difference
FROM load_settlement_summary
WHERE difference <> 0
