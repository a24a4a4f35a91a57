-- The good lines of the Mastercard invoice sheets.
-- uses: sheet_rows
SELECT
    path, line_no, try_cast(c[1] AS DATE) AS billing_cycle_date, c[2] AS invoice_number, c[3] AS activity_ica,
    c[4] AS event_id, c[5] AS currency, c[6] AS collection_method,
    try_cast(c[7] AS DECIMAL(18, 2)) AS total_charge, try_cast(c[8] AS DECIMAL(18, 2)) AS vat_charge
FROM sheet_rows
WHERE feed = 'mastercard_fees' AND fault IS NULL
