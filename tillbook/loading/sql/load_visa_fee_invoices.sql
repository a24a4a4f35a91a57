-- The good lines of the Visa invoice sheets.
-- uses: sheet_rows
SELECT
    path, line_no, try_cast(c[1] AS DATE) AS invoice_date, c[2] AS invoice_account, c[3] AS entity_id, c[4] AS mapping,
    c[5] AS billing_line, c[6] AS billing_currency, c[7] AS current_or_previous,
    try_cast(c[8] AS DECIMAL(18, 2)) AS total, try_cast(c[9] AS DECIMAL(18, 2)) AS tax
FROM sheet_rows
WHERE feed = 'visa_fees' AND fault IS NULL
