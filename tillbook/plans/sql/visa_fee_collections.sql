-- Visa's fees with their tax, by invoice day, account, currency and who they are collected from.
-- uses: load_visa_fee_invoices, lookup_rows
WITH lines AS (
    SELECT i.*, b.c, count(b.line_no) OVER (PARTITION BY path, i.line_no) > 1 AS is_ambiguous
    FROM load_visa_fee_invoices i
    LEFT JOIN (FROM lookup_rows WHERE name = 'bin_map') b
        ON b.c[1] = invoice_account AND b.c[2] = coalesce(mapping, entity_id)
    QUALIFY row_number() OVER (PARTITION BY path, i.line_no ORDER BY b.line_no) = 1
)
SELECT
    invoice_date, invoice_account, upper(billing_currency) AS billing_currency,
    coalesce(c[3], own_product)
        || if(current_or_previous ILIKE 'current billing', ' - Next Collection - ', ' - Previously Collected - ')
        || coalesce(c[5], company) AS reporting_summary,
    count(*) AS line_count, count(*) FILTER (is_ambiguous) AS ambiguous_lines,
    sum(coalesce(total, 0)) AS total, sum(coalesce(tax, 0)) AS tax,
    sum(coalesce(total, 0) + coalesce(tax, 0)) AS combined_amount
FROM lines
LEFT JOIN (VALUES ('ACC-100', 'ACQ', 'NORTH'), ('ACC-200', 'ACQ', 'SOUTH')) own (invoice_account, own_product, company)
    USING (invoice_account)
GROUP BY ALL
