-- The good lines of the non-sale fee sheets.
-- uses: sheet_rows
SELECT
    path, line_no,
    try(make_date(c[1]::INTEGER, c[2]::INTEGER, 1)) AS period_start,
    try_cast(c[3] AS BIGINT) AS bid,
    try_cast(c[4] AS DECIMAL(28, 2)) + try_cast(c[5] AS DECIMAL(28, 2)) AS scheme_fee,
    'Non Sale Scheme Fees' AS comment
FROM sheet_rows
WHERE feed = 'non_sale_fees' AND fault IS NULL
